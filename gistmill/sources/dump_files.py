"""Split XML dump files into page records, and restore dump files from stored blocks."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gistmill.operators.ordering import add_range_slices
from gistmill.session import shuffle_partitions
from gistmill.sources import filesystem
from gistmill.sources.scratch import store

PAGE_START = "<page>"
PAGE_END = "</page>"

PART_BYTES = 8 << 20


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob of dump files into one ``page_xml`` row per complete page.

    Plain and bzip2 files are both splittable, so even a single large file is read in parallel. The opening
    tag is the record delimiter, which prevents a truncated page from being merged with the next one.
    """
    records = spark.read.text(path, lineSep=PAGE_START, recursiveFileLookup=True)
    # A file's first record follows no opening tag, but looks like a page if the file starts mid-page.
    first_split_path = F.when(
        F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
    ).otherwise("")
    is_preamble = F.arrow_udf(_flag_file_starts, "BOOLEAN").asNondeterministic()
    pages = records.withColumn("is_preamble", is_preamble(first_split_path)).filter(
        ~F.col("is_preamble") & F.col("value").contains(PAGE_END)
    )
    content = F.substring_index("value", PAGE_END, 1)
    return pages.select(
        F.concat(F.lit(PAGE_START), content, F.lit(PAGE_END)).alias("page_xml")
    )


def restore_dump_files(
    blocks: DataFrame, output_dir: str, part_bytes: int = PART_BYTES
) -> None:
    """Write ``(file_name, block_no, block_text)`` rows as UTF-8 dump files, compressing the ``.bz2`` ones.

    Each file gets its own folder. To avoid assembling a large file in a single task, it is written in parts of
    about ``part_bytes`` bytes. Parts are split on page boundaries, so they contain exactly the original pages.
    """
    parts = _file_parts(blocks, part_bytes).withColumn(
        "file", _safe_folder_name(F.col("file_name"))
    )
    is_compressed = F.col("file_name").endswith(".bz2")
    for subfolder, codec, predicate in (
        ("plain", "none", ~is_compressed),
        ("compressed", "bzip2", is_compressed),
    ):
        # A file's first part (where ``part`` is null) must precede any other part written with it.
        sorted_parts = (
            parts.filter(predicate)
            .sortWithinPartitions("file", "part")
            .select("file", "text")
        )
        sorted_parts.write.partitionBy("file").text(
            filesystem.join(output_dir, subfolder), compression=codec
        )


def _safe_folder_name(file_name: Column) -> Column:
    """Build a name valid on any file system: a hash for uniqueness plus the sanitized file name for readability."""
    return F.concat_ws(
        "-",
        F.sha1(file_name),
        F.regexp_replace(F.right(file_name, F.lit(100)), r"[^\w.-]", "_"),
    )


def _flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag rows whose file path is non-empty and differs from the previous row's in the same task.

    A column expression cannot access the previous row without a shuffle. The page text itself stays in the JVM.
    """
    last_path = pa.array([""])
    for paths in batches:
        shifted = pa.concat_arrays([last_path.cast(paths.type), paths])
        last_path = shifted[-1:]
        yield pc.and_(pc.not_equal(paths, shifted[:-1]), pc.not_equal(paths, ""))


def _file_parts(blocks: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``(file_name, part, text)`` rows. ``part`` is the starting block number, null for a file's first part."""
    text = F.col("block_text")
    file_sizes = blocks.groupBy("file_name").agg(
        F.sum(F.octet_length(text)).alias("bytes")
    )
    if file_sizes.filter(F.col("bytes") > part_bytes).isEmpty():
        pieces = blocks.withColumns({"part": F.lit(None).cast("bigint"), "piece": text})
    else:
        before_tag = F.left(text, F.col("tag_at") - 1)
        from_tag = F.substr(text, F.col("tag_at"))
        split_pieces = F.array(
            _piece_struct("previous_cut", before_tag), _piece_struct("cut", from_tag)
        )
        block_pieces = F.when(
            F.col("cut").isNull(), F.array(_piece_struct("previous_cut", text))
        ).otherwise(split_pieces)
        pieces = blocks.join(
            _cuts(blocks, part_bytes), ["file_name", "block_no"]
        ).select("*", F.inline(block_pieces))
    sorted_pieces = F.sort_array(F.collect_list(F.struct("block_no", "piece")))["piece"]
    return (
        pieces.repartition(shuffle_partitions(blocks.sparkSession), "file_name", "part")
        .groupBy("file_name", "part")
        .agg(F.array_join(sorted_pieces, "").alias("text"))
    )


def _cuts(blocks: DataFrame, part_bytes: int) -> DataFrame:
    """Find the split points between file parts, returning one row per non-empty block.

    If a part starts in the block, ``cut`` is the block number and ``tag_at`` is the position of the split.
    ``previous_cut`` is the block number of the preceding split point.

    A part starts at the first opening tag in each chunk of ``part_bytes``, even if the tag spans blocks. Only block
    sizes and boundary characters are sorted, within range slices, so no single task processes an entire large file.
    """
    text = F.col("block_text")
    overlap_chars = F.lit(len(PAGE_START) - 1)
    metadata_columns = {
        "bytes": F.octet_length(text),
        "chars": F.length(text),
        "head": F.left(text, overlap_chars),
        "tail": F.right(text, overlap_chars),
        "whole_tag_at": F.nullif(F.instr(text, PAGE_START), F.lit(0)),
    }
    block_metadata = (
        blocks.filter(text != "").withColumns(metadata_columns).drop("block_text")
    )
    sliced = store(
        add_range_slices(block_metadata, "file_name", "block_no"), "block-outlines"
    ).frame

    slice_window = Window.partitionBy("file_name", "slice").orderBy("block_no")
    preceding_blocks = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    lookahead = F.concat_ws(
        "",
        *(
            F.lead("head", offset).over(slice_window)
            for offset in range(1, len(PAGE_START))
        )
    )
    spanning_tag_pos = (
        F.col("chars")
        - F.length("tail")
        + F.nullif(F.instr("seam", PAGE_START), F.lit(0))
    )
    chunk_index = F.when(
        F.col("tag_at").isNotNull(),
        F.floor(F.sum("bytes").over(slice_window) / part_bytes),
    )
    is_chunk_start = F.col("stretch") > F.coalesce(
        F.max("stretch").over(preceding_blocks), F.lit(-1)
    )
    with_cuts = (
        sliced.withColumn("seam", F.concat("tail", F.left(lookahead, overlap_chars)))
        .withColumn("tag_at", F.coalesce("whole_tag_at", spanning_tag_pos))
        .withColumn("stretch", chunk_index)
        .withColumn("cut", F.when(is_chunk_start, F.col("block_no")))
    )
    preceding_slices = (
        Window.partitionBy("file_name")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_cuts = with_cuts.groupBy("file_name", "slice").agg(F.max("cut").alias("cut"))
    inherited_cuts = last_cuts.select(
        "file_name", "slice", F.max("cut").over(preceding_slices).alias("inherited")
    )
    previous_cut = F.coalesce(F.max("cut").over(preceding_blocks), "inherited").alias(
        "previous_cut"
    )
    return with_cuts.join(inherited_cuts, ["file_name", "slice"]).select(
        "file_name", "block_no", "cut", "tag_at", previous_cut
    )


def _piece_struct(part_column: str, text: Column) -> Column:
    return F.struct(F.col(part_column).alias("part"), text.alias("piece"))
