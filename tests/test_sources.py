from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import (
    LARGE_INPUT_CONF,
    files_in,
    collect_sorted_rows,
    list_scratch_tables,
)
from tillbook import Store
from tillbook.session import settings, summary_frame
from tillbook.sources.csv_files import export_csv, read_csv_export
from tillbook.sources.scratch import (
    keeping_last_table,
    materialize,
    materialize_all,
    releasing_tables,
    scratch_folder,
)


def read_csv_parts(csv_dir) -> list[str]:
    return [path.read_text() for path in sorted(Path(csv_dir).glob("part-*"))]


def test_failed_run_leaves_published_tables_unchanged(spark, store):
    with store.publish() as draft:
        assert draft.replace_all({"a": spark.range(1), "b": spark.range(2)}) == {
            "a": 1,
            "b": 2,
        }
    files_before = files_in(store.path)

    with pytest.raises(RuntimeError), store.publish() as draft:
        draft.replace("a", spark.range(5))
        raise RuntimeError("stopped between two tables")

    assert [store.read(name).count() for name in "ab"] == [1, 2]
    assert files_before.items() <= files_in(store.path).items()


def test_publish_retains_tables_unless_keep_tables_is_false(spark, store):
    for name in "ab":
        with store.publish() as draft:
            draft.append(name, spark.range(1))
    assert store.latest().names == ["a", "b"] and not store.unused_folders()

    with store.publish(keep_tables=False) as draft:
        draft.replace("c", spark.range(0))
    assert store.latest().names == ["c"] and store.read("c").count() == 0
    assert len(store.unused_folders()) == 2


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("tillbook.sources.store.BUNDLE", 3)
    folder_counts = []
    for row_id in range(11):
        with store.publish() as draft:
            assert collect_sorted_rows(
                draft.append("log", spark.range(row_id, row_id + 1))
            ) == [(row_id,)]
        folder_counts.append(len(store.latest().paths("log")))
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert collect_sorted_rows(store.read("log")) == collect_sorted_rows(
        spark.range(11)
    )


def test_latest_returns_most_recent_version(store):
    for run_number in range(1, 20):
        with store.publish() as draft:
            draft.notes["run"] = run_number
        assert store.latest().notes == {"run": run_number}


def test_concurrent_publish_rejects_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slower_draft:
        slower_draft.notes["winner"] = "slower"
        with Store(spark, store.path).publish() as faster_draft:
            faster_draft.notes["winner"] = "faster"
    assert store.latest().notes == {"winner": "faster"}


@pytest.mark.parametrize("name", ["../other", "", ".", "a/b", "*"])
def test_rejects_path_unsafe_table_names(store, name):
    with pytest.raises(ValueError), store.publish() as draft:
        draft.reserve(name, StructType())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_releasing_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with releasing_tables(spark):
        dfs = materialize_all([spark.range(1), spark.range(2)], "numbers")
        table_dirs = [df.inputFiles()[0].rpartition("/")[0] for df in dfs]
        assert all(map(files_in, table_dirs))
    assert not any(map(files_in, table_dirs)) and existing_df.count() == 3


def test_keeping_last_table_deletes_earlier_tables(spark):
    tables_before = list_scratch_tables(spark)
    with releasing_tables(spark):
        with keeping_last_table(spark) as release_earlier:
            df = spark.range(1)
            for _ in range(3):
                df = materialize(df.union(df), "numbers")
                release_earlier()
                assert len(list_scratch_tables(spark) - tables_before) == 1
        assert df.count() == 8
    assert list_scratch_tables(spark) == tables_before


def test_keeping_last_table_cleans_up_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(ArithmeticError), keeping_last_table(spark):
        materialize(spark.range(1), "numbers")
        raise ArithmeticError
    assert list_scratch_tables(spark) == tables_before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


@search(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text('a,"\\\n\r #\t\0é😀\ufeff') | st.text() | st.none(), min_size=60)
)
@example(
    [
        "a\r",
        "\r\n",
        "\n",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "\0",
        "\ufeffx",
        "x" * 2_000_000,
    ]
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    df = summary_frame(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, b string",
    )
    csv_dir = scratch_folder(spark, "csv")
    export_csv(df, csv_dir)
    actual = sorted(
        collect_sorted_rows(read_csv_export(spark, csv_dir, df.schema)),
        key=lambda row: row[1],
    )
    assert actual == [(text or None, n, text or None) for n, text in enumerate(texts)]


def test_csv_export_uses_standard_field_formats(spark, tmp_path):
    values = (
        31102958.18,
        1e-5,
        2e7,
        Decimal("1E+9"),
        None,
        'a "b", c ',
        date(2024, 1, 2),
    )
    df = summary_frame(
        spark,
        [(*values, datetime(2024, 1, 2, 3, 4, 5, 6))],
        "a double, b double, c double, d decimal(12,2), e int, f string, g date, h timestamp_ntz",
    )
    export_csv(df, str(tmp_path / "csv"), single_file=True)
    assert read_csv_parts(tmp_path / "csv") == [
        "a,b,c,d,e,f,g,h\n"
        '31102958.18,0.00001,20000000,1000000000.00,,"a ""b"", c ",'
        "2024-01-02,2024-01-02T03:04:05.000006\n"
    ]


def test_csv_export_preserves_single_column_null_row(spark, tmp_path):
    df = summary_frame(spark, [(None,), ("a",)], "only string")
    export_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv_export(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_export_preserves_row_order_across_part_files(spark, tmp_path):
    with settings(spark, LARGE_INPUT_CONF):
        export_csv(
            spark.range(100).orderBy("id", ascending=False), str(tmp_path / "csv")
        )
    parts = read_csv_parts(tmp_path / "csv")
    assert len(parts) > 1
    assert [int(line) for text in parts for line in text.split()[1:]] == [
        *range(99, -1, -1)
    ]
