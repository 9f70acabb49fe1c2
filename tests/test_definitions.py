"""Tests for cube definitions and the cuboid lattice."""

import pytest
from pyspark.sql.types import StructType

from cubeloom.errors import DefinitionError
from cubeloom.plans.definition import CubeDefinition, Dimension
from cubeloom.plans.lattice import Lattice


def test_xml_duplicates_keep_first_position_last_name_and_first_fact():
    definition = CubeDefinition.from_xml("""<cube xmlns="urn:example:cubes">
          <dimension><name>Sort</name><columnname>type</columnname></dimension>
          <!-- <dimension><name>Zip</name><columnname>zip</columnname></dimension> -->
          <dimension><columnname>at.city</columnname><name>A &amp; <![CDATA[B]]></name></dimension>
          <dimension><name>Kind</name><columnname>type</columnname></dimension>
          <fact>price</fact><fact>beds</fact><measure>sum</measure><measure>tally</measure>
        </cube>""")
    assert definition.dimensions == (
        Dimension("type", "Kind"),
        Dimension("at.city", "A & B"),
    )
    assert (definition.fact, definition.measure) == ("price", "sum")


@pytest.mark.parametrize(
    "xml",
    [
        None,
        "",
        "<cube><fact>y</fact><measure>sum</measure>",
        "<cube><fact>y</fact></cube>",
        "<cube><fact>y</fact><measure>tally</measure></cube>",
        "<cube><dimension><name>A</name></dimension><fact>y</fact><measure>sum</measure></cube>",
        '<!DOCTYPE c [<!ENTITY e SYSTEM "x.txt">]><c><fact>&e;</fact><measure>sum</measure></c>',
    ],
)
def test_invalid_xml_is_rejected(xml):
    with pytest.raises(DefinitionError):
        CubeDefinition.from_xml(xml)


@pytest.mark.parametrize(
    "dimension, fact",
    [("A", "v"), ("a.k", "v"), ("open", "v"), ("a", "flag"), ("a", "m"), ("a", "")],
)
def test_validation_rejects_missing_fields_and_unsupported_types(dimension, fact):
    schema = "a string, v int, flag boolean, m struct<k: int>, open map<string, int>"
    with pytest.raises(DefinitionError):
        CubeDefinition.of([dimension], fact).validate(StructType.fromDDL(schema))


def test_display_names_become_distinct_column_names():
    display_names = {"a.b": "a.b", "c": "Town", "d": "town", "e": "fact_value", "f": ""}
    columns = CubeDefinition.from_names(display_names, "v").columns
    assert columns == ["a_b", "Town", "town_", "fact_value_", "_"]


def test_cuboid_id_is_bitmask_of_rolled_up_dimensions():
    lattice = Lattice(["a", "b", "c"])
    assert [lattice.number(list(dims)) for dims in ("abc", "bc", "a", "")] == [
        0,
        4,
        3,
        7,
    ]
    assert lattice.kept(2) == ["a", "c"]
    assert lattice.answered_by(5) == [5, 7]
    assert lattice.up_to(1) == [["a"], ["b"], ["c"], []]
    with pytest.raises(DefinitionError):
        lattice.number(["d"])
