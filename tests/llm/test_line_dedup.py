import random
from collections import defaultdict

import pytest

from tallyhouse.llm import line_dedup, queries, queries_sql
from tallyhouse.llm.line_dedup import LineIndex, LineDedupConfig
from tallyhouse.sources.bucketed import BucketedTable
from tallyhouse.sources.namespace import Namespace
from tests.llm.support import EDGE_CASE_ROWS, ask, make_df, add_conflicting_columns
from tests.support.datasets import assert_same_rows, executed_plan

NOTICE = "Exactly twenty signs"


def plain(rows, config=LineDedupConfig()):
    def normalise(line):
        return line.encode().strip().lower().decode()

    docs = [(id_, (text or "").split("\n")) for id_, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in docs:
        for line in map(normalise, lines):
            if doc_id is not None and len(line) >= config.min_length:
                doc_ids_by_line[line].add(doc_id)
    keep_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= config.min_documents
    }
    for doc_id, lines in docs:
        retained_lines = [
            line for line in lines if keep_ids.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_results(docs):
    return docs.select("doc_id", "text", "n_lines", "n_dropped").collect()


def count_stored_rows(spark, store):
    return sum(df.count() for df in Namespace(spark, store).read_all().values())


def test_line_dedup_matches_sql(spark, usual_dir):
    actual = queries.deduplicated_lines(spark, usual_dir).collect()
    assert_same_rows(actual, ask(usual_dir, queries_sql.DEDUPLICATED_LINES))
    assert any(row.n_dropped for row in actual)


def test_handles_edge_cases_and_threshold_boundaries(spread):
    short_line = "😀" * 19
    accented_line = "É" * 20
    rare_line = "a line of just two documents"
    long_text = "\n".join(f"one of very many lines, number {n}" for n in range(60_000))
    rows = [
        *EDGE_CASE_ROWS,
        *[(30, f"{NOTICE}\n{short_line}\n{rare_line}\n{accented_line}\n\n{NOTICE}\n")]
        * 2,
        (30, f"{rare_line}\n{NOTICE}"),
        (
            31,
            f"\t {NOTICE.upper()}\v\f\r\n\xa0{NOTICE}\n {short_line} \n{accented_line}\n{rare_line}",
        ),
        (32, f"{NOTICE}\n{short_line}\n{accented_line.lower()}\n{NOTICE}"),
        (None, NOTICE),
        (None, rare_line),
        *((doc_id, f"{long_text}\nend") for doc_id in (40, 41, 42)),
    ]
    docs = add_conflicting_columns(make_df(spread, rows))
    deduped_df = line_dedup.deduplicate(docs, batches=2)
    actual = collect_results(deduped_df)
    assert_same_rows(actual, plain(rows))
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    dropped_counts = {(row.doc_id, row.n_dropped) for row in actual if row.n_dropped}
    assert dropped_counts == {
        (30, 2),
        (30, 1),
        (31, 1),
        (None, 1),
        (40, 60_000),
        (41, 60_000),
    }


def test_unordered_batches_compact_into_levels_and_match_single_batch(spread, store):
    rng = random.Random(7)
    config = LineDedupConfig(min_length=1, min_documents=4)
    lines = [f"line {n}" for n in range(200)]
    weights = [1 / (n + 1) for n in range(200)]
    rows = [
        (n, "\n".join(rng.choices(lines, weights, k=8)))
        for n in rng.sample(range(100), 100)
    ]
    run_counts = []
    for start in range(0, 100, 20):
        index = LineIndex(Namespace(spread, store), config, runs_per_level=2)
        index.add(make_df(spread, rows[start : start + 25]))
        run_counts.append(index.run_counts())
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    actual = collect_results(line_dedup.drop_common_lines(make_df(spread, rows), index))
    assert_same_rows(actual, plain(rows, config))
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(Namespace(spread, store))


def test_incremental_dedup_uses_previous_batches_and_is_idempotent(spread, store):
    initial_rows = [(1, NOTICE), (9, NOTICE)]
    new_rows = [(5, f"own\n{NOTICE}"), (6, None)]
    initial_df = line_dedup.deduplicate(
        make_df(spread, initial_rows), batches=1, store=store
    )
    assert_same_rows(
        collect_results(initial_df), [(1, NOTICE, 1, 0), (9, NOTICE, 1, 0)]
    )
    for _ in range(2):
        incremental_df = line_dedup.deduplicate(
            make_df(spread, new_rows), batches=1, store=store
        )
        assert_same_rows(
            collect_results(incremental_df), [(5, "own", 2, 1), (6, "", 1, 0)]
        )


def test_hot_line_stores_three_rows_and_replayed_batch_adds_none(
    spread, store, stop_at_release
):
    def add_batch(*doc_ids):
        index = LineIndex(Namespace(spread, store), runs_per_level=2)
        index.add(make_df(spread, [(doc_id, NOTICE) for doc_id in doc_ids]))
        return count_stored_rows(spread, store), [
            row.keeper for row in index.common_lines().collect()
        ]

    assert add_batch(*range(500, 1000)) == add_batch(*range(1000)) == (3, [999])
    stop_at_release(2)
    with pytest.raises(InterruptedError):
        add_batch(7, 2000)
    assert count_stored_rows(spread, store) == 4 and add_batch(7, 2000) == (3, [2000])


def test_sort_merge_join_and_compaction_do_not_shuffle_stored_runs(
    spread, store, monkeypatch
):
    plans, original_save = [], BucketedTable.save

    def record_plan(table, df, *args):
        plans.append(executed_plan(df))
        original_save(table, df, *args)

    monkeypatch.setattr(BucketedTable, "save", record_plan)
    index = LineIndex(Namespace(spread, store), runs_per_level=2)
    for start in (0, 5):
        index.add(
            spread.range(start, 9).selectExpr(
                "id AS doc_id", f"'{NOTICE}{start}' AS text"
            )
        )
    _, join_plan, compaction_plan = plans[:3]
    compaction_plan = compaction_plan if "FileScan" in compaction_plan else plans[3]
    assert (
        "SortMergeJoin" in join_plan
        and "LeftAnti" in join_plan
        and "Bucketed: true" in join_plan
    )
    assert join_plan.count("Exchange") == 1 and "Exchange" not in compaction_plan
