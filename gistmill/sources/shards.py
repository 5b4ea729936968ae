"""Readers and writers for numbered JSON Lines and text shards.

A shard is a file or directory directly under the input directory, identified by the last number in
its name: ``articles.3.txt``, ``articles-3.jsonl.gz`` and ``shard=3/`` are all shard 3. To exclude
unrelated files, end the path with a glob pattern, as in ``data/articles.*.txt``. All selected
shards are read in one scan, which Spark splits by size, so a large shard doesn't cause a straggler.
"""

import fnmatch
import posixpath
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from gistmill.sources import files

# By default, Spark truncates timestamps to milliseconds and formats them in the session time zone.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Matches the last number in a name, ignoring extensions such as ".bz2", in both Python and Java.
SHARD_NUMBER_PATTERN = r"((?<==)-[0-9]+|[0-9]+)[^0-9.]*(?:\.[A-Za-z][A-Za-z0-9]*)*$"
# Bit layout of a generated line id (63 bits in total).
_SHARD_BITS, _SPLIT_BITS, _ROW_BITS = 16, 21, 26


def _split_glob_path(path: str) -> tuple[str, str]:
    parent, basename = posixpath.split(path)
    return (parent or ".", basename) if "*" in basename else (path, "*")


def list_shards(spark: SparkSession, input_dir: str) -> dict[int, list[str]]:
    """Return the paths of each shard in ``input_dir``, in ascending shard order."""
    input_dir, pattern = _split_glob_path(input_dir)
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"no such folder: {input_dir}")
    shard_paths: dict[int, list[str]] = {}
    for name in files.list_names(spark, input_dir):
        if name.startswith(("_", ".")) or not fnmatch.fnmatchcase(name, pattern):
            continue
        match = re.search(SHARD_NUMBER_PATTERN, name)
        if match is None:
            raise ValueError(f"{name} in {input_dir} has no shard number")
        shard_paths.setdefault(int(match.group(1)), []).append(
            posixpath.join(input_dir, name)
        )
    return dict(sorted(shard_paths.items()))


def select_shards(
    spark: SparkSession, input_dir: str, shards: Collection[int] | None
) -> dict[int, list[str]]:
    """Return the paths of the requested shards, which must exist. ``None`` selects all shards."""
    shard_paths = list_shards(spark, input_dir)
    if shards is None:
        return shard_paths
    if missing := sorted(set(shards) - set(shard_paths)):
        raise FileNotFoundError(f"{input_dir} lacks the shards {missing}")
    return {shard: paths for shard, paths in shard_paths.items() if shard in shards}


def _load_shards(
    spark: SparkSession,
    reader: DataFrameReader,
    input_dir: str,
    shards: Collection[int] | None,
) -> DataFrame:
    paths = [
        path
        for group in select_shards(spark, input_dir, shards).values()
        for path in group
    ]
    df = reader.option("recursiveFileLookup", "true").load(paths)
    # Skip the URI scheme, the host and the input directory's path components.
    depth = files.depth(spark, _split_glob_path(input_dir)[0])
    shard_name_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)"
    shard_name = F.regexp_extract("_metadata.file_path", shard_name_pattern, 1)
    sanitized_name = F.regexp_replace(shard_name, "%[0-9A-F]{2}", "_")
    return df.withColumn(
        "shard", F.regexp_extract(sanitized_name, SHARD_NUMBER_PATTERN, 1).cast("int")
    )


def with_line_ids(df: DataFrame) -> DataFrame:
    """Fill missing ``line_id`` values with negative ids built from the shard, split and row index.

    Shards read in different runs get distinct ids unless their numbers differ by a multiple of
    65,536. A retried task reads the same split in the same order and generates the same ids. Two
    scans may be split differently, so materialize the result before a self-join. Apply filters
    first, because this step blocks predicate pushdown.
    """
    split_id = F.shiftright("_place", 33)
    row_index = F.col("_place") % 2**33
    shard = F.pmod(F.col("shard"), F.lit(2**_SHARD_BITS)).cast("long")
    generated_id = F.when(
        (split_id < 2**_SPLIT_BITS) & (row_index < 2**_ROW_BITS),
        F.lit(-(2**63))
        + F.shiftleft(F.shiftleft(shard, _SPLIT_BITS) + split_id, _ROW_BITS)
        + row_index,
    ).otherwise(
        F.raise_error("too many splits or lines to number; give the records a line_id")
    )
    existing_id = F.col("line_id") if "line_id" in df.columns else F.lit(None)
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df.withColumn("line_id", F.coalesce(existing_id, generated_id)).drop(
        "_place"
    )


def scan_json_shards(
    spark: SparkSession,
    input_dir: str,
    schema: str | None = None,
    shards: Collection[int] | None = None,
) -> DataFrame:
    """Read JSON Lines records and add a ``shard`` column. The schema is inferred if omitted.

    The read fails on any line that doesn't match the schema; use the ingest job for dirty input.
    """
    reader = spark.read.format("json").option("mode", "FAILFAST")
    return _load_shards(
        spark, reader.schema(schema) if schema else reader, input_dir, shards
    )


def read_json_shards(
    spark: SparkSession,
    input_dir: str,
    schema: str | None = None,
    shards: Collection[int] | None = None,
) -> DataFrame:
    """Read records with ``scan_json_shards`` and generate any missing ``line_id`` values."""
    return with_line_ids(scan_json_shards(spark, input_dir, schema, shards))


def read_text_shards(
    spark: SparkSession, input_dir: str, shards: Collection[int] | None = None
) -> DataFrame:
    """Read text shards as ``(shard, line)`` rows."""
    lines_df = _load_shards(spark, spark.read.format("text"), input_dir, shards)
    return lines_df.select("shard", F.col("value").alias("line"))


def write_json_shards(df: DataFrame, output_dir: str, compress: bool = False) -> None:
    """Write JSON Lines partitioned by ``shard``, omitting null fields. Fails if the output exists.

    With ``compress`` the files are gzipped, which the shard readers detect from the file extension.
    """
    options = JSON_WRITE_OPTIONS | (_GZIP_OPTIONS if compress else {})
    df.write.options(**options).partitionBy("shard").json(output_dir)


def escape_leading_bom(col_name: str) -> Column:
    """Prepend a newline to values that start with U+FEFF.

    At the start of a file, readers would otherwise strip that character as a byte order mark.
    """
    prefix = F.when(F.col(col_name).startswith("\ufeff"), "\n").otherwise("")
    return F.concat(prefix, F.col(col_name)).alias(col_name)


def write_text_shards(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``(shard, line)`` rows as text partitioned by shard. Fails if the output exists."""
    lines_df.select("shard", "line").write.partitionBy("shard").text(output_dir)
