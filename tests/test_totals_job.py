"""Tests for the totals job, its text files and reconciliation of stored results."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cubeloom import (
    CubeDefinition,
    check_staged_total,
    run_json_totals_job,
    run_totals_job,
)
from cubeloom.errors import BadLineError, DefinitionError, StorageError
from cubeloom.jobs.totals_job import reconcile_totals, sum_pair_lines
from cubeloom.sources import pairs
from cubeloom.sources.files import HadoopFileSystem
from cubeloom.sources.lines import read_lines
from cubeloom.sources.literal import create_local_dataframe
from cubeloom.workspace import new_scratch_path
from tests.compare import assert_same_rows

KEY_CUBE_DEFINITION = CubeDefinition.of(["k"], "v")
EDGE_CASE_KEYS = [
    *["\ufeffa", "", " ", '"', '""', "\\", '\\"', "a\r\nb", "\r", "#a", "null", "\x00"],
    "x" * 50_000,
]


@pytest.fixture
def rows(spark):
    records = [
        (1, "a", 5),
        (2, "a", 2_000_000_000),
        (3, "b,", 2_000_000_000),
        (5, None, None),
    ]
    return create_local_dataframe(
        spark, [*records, (4, None, 9)], "id int, k string, v int"
    )


def test_total_is_written_once_and_staging_is_overwritten(spark, rows, tmp_path):
    staging_path = str(tmp_path / "pairs")
    output_path = tmp_path / "total"
    run_totals_job(
        rows.limit(1),
        KEY_CUBE_DEFINITION,
        "id",
        staging_path,
        str(tmp_path / "earlier"),
    )
    run_totals_job(rows, KEY_CUBE_DEFINITION, "id", staging_path, str(output_path))
    assert (
        "".join(x.read_text() for x in output_path.glob("part-*"))
        == "total_sum\t4000000000\n"
    )
    with pytest.raises(StorageError):
        run_totals_job(
            rows.limit(1), KEY_CUBE_DEFINITION, "id", staging_path, str(output_path)
        )
    assert pairs.read_pairs(spark, staging_path).count() == 3
    for recursive in (False, True):
        raw_df = spark.read.csv(staging_path, recursiveFileLookup=recursive)
        assert_same_rows(
            raw_df, [("a", "2000000000"), ("b,", "2000000000"), (None, "0")]
        )


def test_staged_total_is_checked_without_source_data(
    spark, rows, tmp_path, monkeypatch
):
    staging_path, stale_path, latest_path = (
        str(tmp_path / name) for name in ("pairs", "earlier", "latest")
    )
    with pytest.raises(StorageError):
        check_staged_total(spark, staging_path)
    run_totals_job(
        rows.where("id = 1"), KEY_CUBE_DEFINITION, "id", staging_path, stale_path
    )
    run_totals_job(rows, KEY_CUBE_DEFINITION, "id", staging_path, latest_path)
    total = 4_000_000_000
    assert_same_rows(
        check_staged_total(spark, staging_path), [(3, total, None, None, False)]
    )
    assert_same_rows(
        check_staged_total(spark, staging_path, stale_path),
        [(3, total, 5, total - 5, False)],
    )
    assert_same_rows(
        check_staged_total(spark, staging_path, latest_path),
        [(3, total, total, 0, True)],
    )

    monkeypatch.setattr(HadoopFileSystem, "publish_text", lambda *_: None)
    with pytest.raises(StorageError, match="did not finish"):
        run_totals_job(
            rows, KEY_CUBE_DEFINITION, "id", staging_path, str(tmp_path / "stopped")
        )


def test_json_totals_job_keeps_last_valid_fact_per_key(spark, tmp_path):
    lines = [
        '{"k": 1, "v": 9}',
        '{"k": "1", "v": " 2.5"}',
        '{"k": 1, "v": "x"}',
        "",
        "[]",
    ]
    lines += [
        '{"k": 1.0, "v": 4}',
        '{"k": ["a,", "\\""], "v": 0.25}',
        '{"v": 7}',
        '{"k": null}',
    ]
    lines_df = create_local_dataframe(
        spark, list(enumerate(lines))[::-1], "line_id long, line string"
    )
    staging_path, output_path, import_path = paths = [
        str(tmp_path / x) for x in ("pairs", "total", "import")
    ]
    with pytest.raises(BadLineError):
        run_json_totals_job(lines_df, KEY_CUBE_DEFINITION, *paths, strict=True)
    assert not list(tmp_path.iterdir())

    assert_same_rows(
        run_json_totals_job(lines_df, KEY_CUBE_DEFINITION, *paths),
        [("total_sum", 6.75, 4, 3)],
    )
    expected_pairs = [("1", 2.5), ("1.0", 4.0), ('["a,","\\""]', 0.25), ("", 0.0)]
    assert_same_rows(pairs.read_pairs(spark, staging_path, "double"), expected_pairs)
    assert_same_rows(spark.read.text(output_path), [("total_sum\t6.75",)])
    quarantine_df = spark.read.parquet(import_path).where("reason IS NOT NULL")
    assert_same_rows(quarantine_df.select("line_id"), [(2,), (3,), (4,)])
    with pytest.raises(StorageError):
        run_json_totals_job(
            lines_df,
            KEY_CUBE_DEFINITION,
            staging_path,
            output_path,
            str(tmp_path / "again"),
        )


def test_total_is_not_written_on_read_error(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "source"))
    # Add a corrupt file to force a read error.
    (tmp_path / "source" / "part-99.parquet").write_text("not a Parquet file")
    source_df = spark.read.schema(rows.schema).parquet(str(tmp_path / "source"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_totals_job(
            source_df,
            KEY_CUBE_DEFINITION,
            "id",
            str(tmp_path / "pairs"),
            str(tmp_path / "total"),
        )
    assert not (tmp_path / "total").exists()


@pytest.mark.parametrize("fact, order_by", [("k", "id"), ("v", "position")])
def test_rejects_non_integer_fact_or_unknown_order_column(
    rows, tmp_path, fact, order_by
):
    paths = str(tmp_path / "pairs"), str(tmp_path / "total")
    with pytest.raises(DefinitionError):
        run_totals_job(rows, CubeDefinition.of([], fact), order_by, *paths)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(",\"\\\r\n\t #'aé😀\x00\ufeff", max_size=5), min_size=150, max_size=200
    )
)
@example(EDGE_CASE_KEYS)
def test_arbitrary_keys_round_trip_through_staging(spark, keys):
    records = [(key, -i) for i, key in enumerate(keys)]
    staging_path = new_scratch_path(spark, "pairs")
    pairs.write_pairs(
        create_local_dataframe(spark, records, pairs.PAIR_SCHEMA), staging_path
    )
    assert_same_rows(pairs.read_pairs(spark, staging_path), records)


@pytest.mark.parametrize("line", ["a,1.5", "a,", "a", "a,1,2"])
def test_read_pairs_fails_on_invalid_value(spark, tmp_path, line):
    (tmp_path / "pairs.txt").write_text(f"b,1\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|has no value"):
        pairs.read_pairs(spark, str(tmp_path)).collect()


def test_sums_unquoted_pairs_and_quarantines_bad_lines(spark, tmp_path):
    (tmp_path / "pairs.txt").write_text("a,1\nb,null\n\nc,+02,x\n")
    lines_df = read_lines(spark, str(tmp_path / "pairs.txt"))
    paths = str(tmp_path / "total"), str(tmp_path / "bad")
    with pytest.raises(BadLineError):
        sum_pair_lines(lines_df, *paths, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["pairs.txt"]

    assert_same_rows(sum_pair_lines(lines_df, *paths), [("total_sum", 3, 2, 2)])
    assert_same_rows(pairs.get_total_folder(spark, paths[0]).read(), [("total_sum", 3)])
    quarantine_df = spark.read.parquet(paths[1]).select("line_id", "line", "reason")
    assert_same_rows(
        quarantine_df,
        [(1, "b,null", "value is no 32-bit integer"), (2, "", "no value")],
    )


def test_reconciliation_detects_mismatched_totals(spark, rows):
    duplicated_df = rows.union(rows).select(col("v").alias("fact_value"))
    staged_df = create_local_dataframe(spark, [("a", 7)], pairs.PAIR_SCHEMA)
    total_df = create_local_dataframe(spark, [("total_sum", 6)], pairs.TOTAL_SCHEMA)
    mismatched_df = reconcile_totals(
        rows, "v", duplicated_df, staged_df, total_df
    ).where("NOT agrees")
    assert dict(mismatched_df.select("comparison", "difference").collect()) == {
        "cuboid_vs_source": -4_000_000_014,
        "total_vs_staged": 1,
        "total_vs_source": 4_000_000_008,
    }


@pytest.mark.parametrize("stored, agrees", [(1e9 + 3e-7, True), (1e9 + 0.1, False)])
def test_reconciliation_tolerates_floating_point_rounding(spark, stored, agrees):
    source_df, cuboid_df = (
        create_local_dataframe(spark, [(x,)], "fact_value double")
        for x in (1e9, stored)
    )
    total_df = create_local_dataframe(spark, [("total_sum", 1)], pairs.TOTAL_SCHEMA)
    report_df = reconcile_totals(
        source_df, "fact_value", cuboid_df, source_df, total_df
    )
    assert report_df.where("comparison = 'cuboid_vs_source'").first().agrees is agrees
