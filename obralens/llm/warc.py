r"""Write web archives (WARC 1.1) and read them, or older ones, in parallel.

The writer stores a page whose payload equals another one's as a revisit. The
reader splits archives anywhere: every place that holds a version line, such as
``WARC/1.0``, is a candidate record, and its ``Content-Length`` says where its
successor must begin. The same bytes inside a payload make false candidates.
The chain of successors from the start of the file tells them apart: stretches
in which each candidate leads to the next are contracted, and pointer jumping
over the stretches keeps the ones that the first can reach.

Archives are written and read by Spark's text source, so they may lie in any
store it knows, and be compressed (one task then reads a whole file).
``\r\n\r\n`` ends a record and serves as its line separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obralens.llm.steps import settings
from obralens.sources.layers import materialize, new_run_dir

#: What starts a record of any version 1, the rest of the written version line, and what ends a record.
MAGIC, VERSION, END = "WARC/1.", "1\r\n", "\r\n\r\n"

#: The standard's name for revisits that were found by comparing payload digests.
SAME_DIGEST = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def find_revisits(pages: DataFrame, page_id: str, body: str, least_bytes: int) -> DataFrame:
    """``digest`` and ``refers_to`` (the largest page) of every payload of at
    least ``least_bytes`` that several pages share."""
    text = F.coalesce(F.col(body), F.lit(""))
    return (pages.where(F.octet_length(text) >= least_bytes).groupBy(F.sha1(text.cast("binary")).alias("digest"))
            .agg(F.max(page_id).alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))


def write_archives(pages: DataFrame, path: str, page_id: str, url: str, body: str, least_bytes: int = 1000) -> None:
    """Write one record per page under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is a response and the others revisit it; a null payload is
    empty. Line ends in an address are left out, so that it stays one header.
    A page that is given twice is written twice. Records are dated with the time
    of writing.
    """
    spark = pages.sparkSession
    # stored, so that Spark knows its size and broadcasts it only when small
    shared = materialize(find_revisits(pages, page_id, body, least_bytes), new_run_dir(spark, "revisits"))
    text = F.coalesce(F.col(body), F.lit(""))
    rows = (pages.select(F.col(page_id).alias("page"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "[\r\n]", "").alias("uri"),
                         text.alias("payload"), F.sha1(text.cast("binary")).alias("digest"))
            .join(shared, "digest", "left"))
    revisit = F.coalesce(F.col("refers_to") != F.col("page"), F.lit(False))
    stored = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(MAGIC + VERSION), F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit\r\n")).otherwise(F.lit("response\r\n")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", now), _header("WARC-Target-URI", F.col("uri")),
        F.when(revisit, F.concat(_header("WARC-Profile", F.lit(SAME_DIGEST)),
                                 _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        F.lit("Content-Length: "), F.octet_length(stored).cast("string"), F.lit(END), stored)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The bytes after every ``MAGIC``, by split and order within it."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("nth")))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Each chunk's header fields and how far its record reaches. ``whole``
    says that the record ends where the chunk does."""
    head = F.substring_index("value", END, 1)
    chunks = _chunks(spark, path).withColumn("size", F.octet_length("value").cast("long")).withColumn("header", F.octet_length(head) + len(END))

    def field(name: str) -> Column:
        return F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)

    declared = field("Content-Length").try_cast("long")
    parsed = chunks.withColumn("length", F.when(F.col("value").rlike(r"^\d\r\n") & (F.col("header") <= F.col("size")) & (declared >= 0), declared))
    needs = F.col("header") + F.col("length") + len(END)
    whole = F.coalesce(needs == F.col("size"), F.lit(False))
    return parsed.select(
        "file", "split", "nth", "size", "header", "length", whole.alias("whole"), (needs + len(MAGIC)).alias("reach"),
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("uri"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Payload-Digest").alias("declared_digest"),
        field("WARC-Payload-Length").alias("declared_bytes"),
        F.when(whole, F.sha1(_payload("value", "header", "length"))).alias("digest"))


def _payload(value: str, header: str, length: str) -> Column:
    return F.expr(f"substring(cast({value} as binary), cast({header} + 1 as int), cast({length} as int))")


def _with_offsets(chunks: DataFrame) -> DataFrame:
    """Add ``start``, the offset of each candidate's version line: sizes summed
    within every split, then over the splits of a file. What precedes a file's
    first version line has a negative one."""
    step = F.col("size") + len(MAGIC)
    splits = chunks.groupBy("file", "split").agg(F.sum(step).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("split_start"))
    within = Window.partitionBy("file", "split").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.withColumn("before", F.coalesce(F.sum(step).over(within), F.lit(0)))
            .join(splits, ["file", "split"]).withColumn("start", F.col("split_start") + F.col("before") - len(MAGIC))
            .drop("split_start", "before"))


def reachable_stretches(stretches: DataFrame, run_dir: str) -> DataFrame:
    """Pointer jumping: of ``file``, ``stretch``, ``entry`` and ``next`` /
    ``next_entry`` (where its last record leads; null at the end), keep the
    stretches that stretch 0 of the file reaches, with the offset at which
    the chain enters them. Every round doubles the length of the jumps."""
    spark = stretches.sparkSession
    jumps = materialize(stretches.select("file", "stretch", "next", "next_entry"), f"{run_dir}/jumps-0")
    reached = materialize(stretches.where("stretch = 0").select("file", "stretch", F.lit(0).cast("long").alias("entry")), f"{run_dir}/reached-0")
    done, known = 0, reached.count()
    while True:
        done += 1
        onward = (reached.join(jumps, ["file", "stretch"]).where("next is not null")
                  .select("file", F.col("next").alias("stretch"), F.col("next_entry").alias("entry")))
        reached = materialize(reached.unionByName(onward).groupBy("file", "stretch").agg(F.min("entry").alias("entry")), f"{run_dir}/reached-{done}")
        count = reached.count()
        if count == known:
            return reached
        known = count
        far = jumps.select("file", F.col("stretch").alias("next"), F.col("next").alias("far"), F.col("next_entry").alias("far_entry"))
        jumps = materialize(jumps.where("next is not null").join(far, ["file", "next"])
                            .select("file", "stretch", F.col("far").alias("next"), F.col("far_entry").alias("next_entry")), f"{run_dir}/jumps-{done}")


def _verified(placed: DataFrame, run_dir: str) -> DataFrame:
    """For each candidate the start of the true record that it belongs to
    (``owner``), itself for a true record. One task sorts the offsets of one
    file, a few numbers a record."""
    order = Window.partitionBy("file").orderBy("start")
    chain = (placed.select("file", "split", "nth", "start", "length", (F.col("start") + F.col("reach")).alias("successor"))
             .withColumn("breaks", F.when(F.col("successor") == F.lead("start").over(order), 0).otherwise(1)))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    chain = materialize(chain.withColumn("stretch", F.coalesce(F.sum("breaks").over(earlier), F.lit(0))), f"{run_dir}/chain")
    entries = chain.select("file", F.col("start").alias("successor"), F.col("stretch").alias("next"), F.col("start").alias("next_entry"))
    lasts = chain.where("breaks = 1").select("file", "stretch", "successor").join(entries, ["file", "successor"], "left")
    reached = reachable_stretches(lasts, run_dir)
    true_record = (F.col("start") >= F.col("entry")) & F.col("length").isNotNull()
    return (chain.join(reached, ["file", "stretch"], "left")
            .withColumn("owner", F.last(F.when(true_record, F.col("start")), ignorenulls=True).over(order))
            .select("file", "split", "nth", "start", "owner"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: ``file``, ``start``
    (offset), ``record_type``, ``record_id``, ``uri``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (bare hexadecimal SHA-1). The two
    are taken from the payload's bytes, for revisits from the headers.

    A payload may hold anything, version lines and whole records included.
    After a record of wrong length the rest of its file is unreachable and
    left out. Empty files give no rows; one that starts with anything but a
    record raises ``ValueError``.
    """
    # both passes must split the files alike, also if executors come or go between them
    with settings(spark, {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)}):
        return _read(spark, path, new_run_dir(spark, "archives"))


def _read(spark: SparkSession, path: str, run_dir: str) -> DataFrame:
    found = materialize(_with_offsets(_candidates(spark, path)), f"{run_dir}/candidates")
    foreign = found.where("start < 0 and size > 0").select("file").first()
    if foreign:
        raise ValueError(f"not a web archive of version 1: {foreign.file}")
    placed = found.where("start >= 0")
    owned = materialize(_verified(placed, run_dir), f"{run_dir}/owned")
    records = placed.join(owned.where("start = owner").select("file", "start"), ["file", "start"])

    # records with version lines in their payloads are joined from their chunks
    broken = records.where("not whole").select("file", F.col("start").alias("owner"), "header", "length")
    pieces = materialize(owned.join(broken, ["file", "owner"]), f"{run_dir}/pieces")
    joined = (_chunks(spark, path).join(pieces, ["file", "split", "nth"]).groupBy("file", "owner", "header", "length")
              .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("chunks"))
              .withColumn("text", F.array_join(F.col("chunks.value"), MAGIC))
              .select("file", F.col("owner").alias("start"), F.sha1(_payload("text", "header", "length")).alias("joined_digest")))
    joined = materialize(joined, f"{run_dir}/joined")
    revisit = F.col("record_type") == "revisit"
    return records.join(joined, ["file", "start"], "left").select(
        "file", "start", "record_type", "record_id", "uri", "refers_to",
        F.when(revisit, F.col("declared_bytes").try_cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("declared_digest", ":", -1)).otherwise(F.coalesce("digest", "joined_digest")).alias("payload_digest"))
