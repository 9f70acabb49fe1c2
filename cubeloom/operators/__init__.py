"""DataFrame transformations that neither reference tables by name nor write results."""
