from collections import Counter

import pytest
import xxhash

from faremart.errors import BadParameter
from faremart.llm.__main__ import main
from faremart.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparing import to_sorted_tuples

NAMES = [f"{number:02}" for number in range(20)]


def test_slot_allocation_follows_weights_and_ignores_shard_order():
    assert set(Counter(build_lookup_table(NAMES, 2003)).values()) == {100, 101}
    assert build_lookup_table(NAMES[::-1], 2003) == build_lookup_table(NAMES, 2003)
    assert Counter(build_lookup_table({"a": 1, "b": 3}, 401)) == {"a": 100, "b": 301}


def test_removing_shard_reassigns_few_other_slots():
    reassigned = [
        before != after
        for before, after in zip(
            build_lookup_table(NAMES), build_lookup_table(NAMES[1:])
        )
        if before != "00"
    ]
    assert sum(reassigned) < 0.01 * len(reassigned)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), ({"a": 0}, 7), (["a"], 9), (NAMES, 7)],
)
def test_rejects_invalid_lookup_table_parameters(shards, slots):
    with pytest.raises(BadParameter):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(documents):
    def get_expected_shard(doc_id):
        return lookup_table[
            int.from_bytes(
                xxhash.xxh64_digest(str(doc_id).encode(), seed=42), signed=True
            )
            % 2003
        ]

    lookup_table = build_lookup_table(NAMES, 2003)
    sharded_df = assign_shards(documents((n,) for n in range(300)), NAMES, slots=2003)
    assert [row.shard for row in sharded_df.collect()] == list(
        map(get_expected_shard, range(300))
    )
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_shards_round_trips_edge_case_rows(documents, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, ""), (None, None), (2, "long " * 100_000)]
    docs_df = documents(rows).selectExpr("*", "0 AS shard", "'x' AS slot")
    stored_df = write_shards(docs_df, str(tmp_path / "some"), NAMES)
    assert to_sorted_tuples(
        stored_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows)
    assignments = stored_df.select("doc_id", "shard").distinct().collect()
    assert len(assignments) == 3 and all(
        (tmp_path / "some" / f"shard={row.shard}").is_dir() for row in assignments
    )
    assert write_shards(documents([]), str(tmp_path / "none"), NAMES).collect() == []


def test_cli_job_outputs_each_document_once(spark, sample_dir, tmp_path):
    main(["document_shards", sample_dir, f"{tmp_path}/listed"])
    assert sorted(
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/listed").collect()
    ) == list(range(200))
