"""Readers for export files: category lines and parcel-tracking XML of any size.

Spark's XML reader processes each file in a single task. To parse in parallel, this module splits every file into
*fragments* after each ``</booking>``. A fragment that is a well-formed booking on its own is decoded by the task that
reads it. The few remaining fragments are the file's header and footer, malformed records, and parts of a record or
comment that contains the closing tag. These are concatenated into the file's *outline*, with a placeholder booking
for each *gap* left by the well-formed fragments.

The outline is decoded like a complete file, and each gap inherits the disposition of its placeholder (the ``fate``
column): accepted, ignored if it is inside an unknown element, or rejected if it follows a parse error. A gap inside a
comment or CDATA section is plain text, so its fragments are added to the outline instead.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tillstream.functions import xml_text
from tillstream.operators import tracking
from tillstream.operators.frames import built_once, union_by_name
from tillstream.operators.lookups import broadcast_if_small
from tillstream.operators.quality import REASON
from tillstream.session import materialise, clone_session_with_defaults

# A table row is read by a single task regardless of size, so the fragments of larger files are repartitioned.
SPREAD_FROM_BYTES = 16 << 20

# Spark's default file open cost of 4 MB limits a task to 32 files however small they are, which inflates the task and
# output file counts downstream. XML is slow to parse, so lower the open cost to give file size more weight.
_XML_SPLITS = {"spark.sql.files.openCostInBytes": "64k"}

_RECORD_END = "</booking>"
_ORIGIN = (
    "_metadata.file_path AS file_name",
    "_metadata.file_modification_time AS file_time",
)
_FILE = ("file_name", "file_time")

_GAP_ID = f"gap-{uuid.uuid4().hex}"
_STAND_IN = f"<booking><bookingId>{_GAP_ID}</bookingId><consignmentNumber>%s</consignmentNumber>{_RECORD_END}"
_ANY_STAND_IN = _STAND_IN % r"(\d+)"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``(file_name, file_time, line)`` rows, splitting on any standard line ending by default."""
    return spark.read.text(path, lineSep=line_end).selectExpr(*_ORIGIN, "value AS line")


def read_booking_exports(spark: SparkSession, path: str) -> DataFrame:
    """Decode the UTF-8 XML files under ``path``.

    Each file yields rows of ``bookings`` up to its end or first parse error. Any remaining content is returned record
    by record in the ``value`` column of rows with a ``reject_reason``.
    """
    position = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position"
    )
    fragments_df = clone_session_with_defaults(spark, _XML_SPLITS).read.text(
        path, lineSep=_RECORD_END
    )
    return _decode_fragments(
        fragments_df.selectExpr(
            *_ORIGIN, "_metadata.file_size AS file_bytes", position, "value AS text"
        )
    )


def decode_stored_exports(files: DataFrame) -> DataFrame:
    """Decode ``(file_name, file_time, content)`` rows like :func:`read_booking_exports`. File names must be unique."""
    fragment_cols = posexplode(split("content", _RECORD_END)).alias("position", "text")
    fragments_df = files.withColumn("file_bytes", octet_length("content")).select(
        *_FILE, "file_bytes", fragment_cols
    )
    is_large = col("file_bytes") > SPREAD_FROM_BYTES
    num_tasks = files.sparkSession.sparkContext.defaultParallelism
    return _decode_fragments(
        fragments_df.where(~is_large).union(
            fragments_df.where(is_large).repartition(num_tasks, *_FILE, "position")
        )
    )


def check_stored_exports(files: DataFrame) -> DataFrame:
    """Return one row per non-empty stored file, with the ``reject_reason`` for any unparsed remainder."""
    return (
        decode_stored_exports(files)
        .groupBy("file_name")
        .agg(F.max(REASON).alias(REASON))
    )


def _decode_fragments(fragments_df: DataFrame) -> DataFrame:
    parsed = materialise(
        fragments_df.withColumn("bookings", _parse_top_level_bookings())
    ).withColumn("quoted", lit(False))
    outlines_df, gaps_df, disposition_counts = _decode_outlines(parsed)
    if "quoted" in disposition_counts:
        flagged_df = _with_gap_disposition(
            parsed, gaps_df.where("fate = 'quoted'"), disposition_counts["quoted"]
        )
        updates = {
            "quoted": isnotnull("fate"),
            "bookings": when(isnull("fate"), col("bookings")),
        }
        parsed = flagged_df.withColumns(updates).drop("fate")
        outlines_df, gaps_df, disposition_counts = _decode_outlines(parsed)
    well_formed_df = _with_gap_disposition(
        parsed.where(isnotnull("bookings")), gaps_df, sum(disposition_counts.values())
    )
    gap_records_df = well_formed_df.where(
        "fate IS NULL OR fate NOT IN ('ignored', 'quoted')"
    ).select(
        *_FILE,
        when(isnotnull("fate"), concat("text", lit(_RECORD_END))).alias("value"),
        when(isnull("fate"), col("bookings")).alias("bookings"),
        col("fate").alias(REASON),
    )
    remainders_expr = f"filter(split(value, r'{_ANY_STAND_IN}'), (rest, place) -> rest != '' OR place = 0)"
    outline_records_df = outlines_df.selectExpr(
        "*", f"posexplode_outer({remainders_expr}) AS (place, rest)"
    ).selectExpr(
        *_FILE,
        "rest AS value",
        f"IF(place > 0, NULL, filter(bookings, found -> found.bookingId IS DISTINCT FROM '{_GAP_ID}')) AS bookings",
        REASON,
    )
    return union_by_name([gap_records_df, outline_records_df])


@built_once
def _parse_top_level_bookings() -> Column:
    record = concat("text", lit(_RECORD_END))
    return when(
        xml_text.starts_with_element(col("text"), "booking"),
        tracking.parse_fragment_bookings(record, lit(False)),
    )


def _decode_outlines(parsed: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the decoded outlines, the gaps whose bookings are excluded, and the number of such gaps per disposition."""
    fragment = struct(
        "position", "text", "quoted", isnotnull("bookings").alias("sound")
    )
    files = parsed.groupBy(*_FILE).agg(
        collect_list(when(isnull("bookings"), fragment)).alias("parts"),
        F.max(fragment).alias("last"),
        # The reader strips the separator, so only the file size shows whether the last fragment ended with one.
        (F.sum(octet_length("text") + len(_RECORD_END)) <= F.max("file_bytes")).alias(
            "last_is_closed"
        ),
    )
    content_expr = f"""array_join(transform(parts, (part, gap) -> part.text || CASE
        WHEN gap = size(parts) - 1 THEN IF(last_is_closed, '{_RECORD_END}', '')
        ELSE '{_RECORD_END}' || IF(part.quoted, '', format_string('{_STAND_IN}', gap)) END), '')"""
    sorted_df = files.withColumn(
        "parts", expr("sort_array(IF(last.sound, array_append(parts, last), parts))")
    )
    content_df = sorted_df.selectExpr(
        *_FILE,
        f"{content_expr} AS content",
        "parts.position AS starts",
        "last.sound AS sound_end",
    )
    outlines_df = materialise(
        tracking.decode_exports(
            content_df.withColumn(
                "sections", xml_text.extract_special_sections(col("content"))
            )
        )
    )
    gaps_df = outlines_df.select("file_name", inline(_excluded_gaps()))
    return outlines_df, gaps_df, dict(gaps_df.groupBy("fate").count().collect())


@built_once
def _excluded_gaps() -> Column:
    """Return an outline's excluded gaps as an array of ``(gap_start, gap_end, fate)``.

    ``fate`` is ``quoted``, ``ignored`` or a reject reason. A well-formed last fragment is treated as an ignored gap,
    because the outline already includes it.
    """
    accepted_ids = expr(
        f"coalesce(filter(bookings, found -> found.bookingId = '{_GAP_ID}').consignmentNumber, array())"
    )
    quoted_ids, rejected_ids = (
        regexp_extract_all(coalesce(col_name, lit("")), lit(_ANY_STAND_IN), 1)
        for col_name in ("sections", "value")
    )
    all_ids = expr(
        "CAST(slice(sequence(0, size(starts)), 1, size(starts) - 1 + int(sound_end)) AS ARRAY<STRING>)"
    )

    def build_gaps(disposition: Column, gap_ids: Column) -> Column:
        def build_gap(gap_id: Column) -> Column:
            start = get("starts", gap_id)
            end = get("starts", gap_id + 1)
            return struct(
                start.alias("gap_start"),
                end.alias("gap_end"),
                disposition.alias("fate"),
            )

        return transform(gap_ids.cast("array<int>"), build_gap)

    return concat(
        build_gaps(lit("quoted"), quoted_ids),
        build_gaps(col(REASON), array_except(rejected_ids, quoted_ids)),
        build_gaps(
            lit("ignored"),
            array_except(all_ids, concat(accepted_ids, quoted_ids, rejected_ids)),
        ),
    )


def _with_gap_disposition(
    fragments_df: DataFrame, gaps_df: DataFrame, count: int
) -> DataFrame:
    """Add a ``fate`` column with the disposition of the gap each fragment starts or falls within.

    It is null for fragments that match none of the ``count`` gaps in ``gaps_df``.
    """
    if not count:
        return fragments_df.withColumn("fate", lit(None).cast("string"))
    join_condition = expr(
        "file_name = gap_file AND position >= gap_start AND (gap_end IS NULL OR position < gap_end)"
    )
    lookup_df = broadcast_if_small(
        gaps_df.withColumnRenamed("file_name", "gap_file"), count
    )
    return fragments_df.join(lookup_df, join_condition, "left").drop(
        "gap_file", "gap_start", "gap_end"
    )
