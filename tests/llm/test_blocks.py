"""Tests that the partition count of a corpus pass scales with the total text size."""

from tests.llm.corpus import documents
from tipoff.llm.blocks import DocumentBlocks


def test_partition_count_scales_linearly_with_input_bytes(spark):
    def count_partitions(n_texts: int) -> int:
        blocks = DocumentBlocks(
            documents(spark, [(n, "x" * 312) for n in range(n_texts)]), block_bytes=10
        )
        result_df = blocks.apply(
            lambda block: block.select(["doc_id"]), "doc_id bigint"
        )
        return result_df.rdd.getNumPartitions()

    assert (count_partitions(300), count_partitions(3000)) == (300, 3000)
