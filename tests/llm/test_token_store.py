"""Test the ORC token store: exact round trips of synthetic text and use of ORC metadata."""

import struct
import zlib
from random import Random

import pyarrow.orc
import pytest
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_rows
from tillhouse.llm.support.tokenizer import resolve_tokenizer_path
from tillhouse.llm.token_store import TokenStore, ids_crc32

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")


@pytest.mark.usefixtures("as_if_large")
def test_token_ids_round_trip_in_doc_id_order(spark, make_docs, tmp_path):
    rng = Random(8)
    texts = {
        **EDGE_CASE_TEXTS,
        **{n * n: " ".join(generate_words(rng, n)) for n in range(80)},
    }
    store = TokenStore(spark, str(tmp_path))
    store.write(make_docs(texts), TOKENIZER, end_id=2)

    expected = []
    offset = 0
    ref_tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id in sorted(texts):
        ids = [
            *ref_tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, offset, len(ids), ids, checksum))
        offset += len(ids)
    assert (
        collect_sorted_rows(store.read().withColumn("checksum", ids_crc32("ids")))
        == expected
    )

    files = sorted(tmp_path.glob("tokens/*.orc"))
    doc_ids_per_file = [
        pyarrow.orc.read_table(file)["doc_id"].to_pylist() for file in files
    ]
    assert len(files) > 1 and sum(doc_ids_per_file, []) == sorted(texts)


def test_stripes_are_read_in_parallel_and_pruned_by_predicate_pushdown(
    spark, configure, tmp_path
):
    rng = Random(9)
    texts = {2 * n: " ".join(generate_words(rng, 60, 10**6)) for n in range(6000)}
    configure({"spark.sql.shuffle.partitions": "1"})
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, texts), TOKENIZER, 2, stripe_bytes=1, rows_per_index_entry=1000
    )
    [file] = tmp_path.glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(file).nstripes > 3

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert (
        store.read().select(spark_partition_id(), "doc_id").groupBy(1).count().count()
        > 3
    )

    def count_scanned_rows(doc_id):
        matched_df = store.read().filter(col("doc_id") == doc_id)
        assert len(matched_df.collect()) == (doc_id in texts)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # This missing ID is within a stripe's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5001) == 0


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, no_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_docs, TOKENIZER, 2)
    assert store.read().collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(no_docs, TOKENIZER, 2)
