"""WARC archives of web pages: writing, and reading in parallel with a check of the record chain.

A WARC record starts with a magic line, but so may any line of a payload, and a task that starts in the middle of a
large file can't tell the two apart.  So every task takes each magic line as a candidate and reads from its header where
the next record must start.  From the first byte of a file, pointer jumping follows these links in doubling steps.  Only
candidates on the chain are records; all others are payload.

Equal payloads are stored once: one page keeps the response, the others revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.store import new_folder, table, written

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Shorter payloads are always stored.
REVISIT_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, date: str = DATE) -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to uncompressed WARC files in ``path``.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of at least 1000 bytes, the page with the largest
    page_id is the response and the others are revisit records without payload, which name it.  Line breaks in a url are
    written as %0D and %0A; a null url is empty.  A null page_id is written as an empty identifier and never revisits.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    large = rows.where(f"size >= {REVISIT_BYTES} AND page_id IS NOT NULL").select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = written(large.join(first, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), _line("Content-Type", F.lit("text/html; charset=utf-8")), F.lit("Content-Length: "), F.col("size").cast("string"), F.lit(BREAK)
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(
            _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        )).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(BREAK),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between magic lines: file, place (its order in the file), text and mark, which stands for the text.

    Spark splits large files.  How it deals them out depends on the cores it has, so another reading of the same files may
    give other places; the marks stay.
    """
    order = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        order.alias("place"),
        F.col("value").alias("text"),
        F.struct(F.xxhash64("value").alias("one"), F.xxhash64(F.lit(1), "value").alias("two")).alias("mark"),
    )


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.concat(F.lit("\n"), F.substring_index("text", BREAK, 1), F.lit("\r\n")), rf"(?i)\n{name}: *([^\r\n]*)\r\n", 1), F.lit(""))


def _fields(keep_payload: bool) -> list[Column]:
    """Header fields and payload of whole records in ``text`` (without the magic line)."""
    head = F.length(F.substring_index("text", BREAK, 1)) + F.lit(len(BREAK))
    block = F.substring("text", head + 1, F.length("text") - head - len(BREAK))
    http = F.substring_index(block, BREAK, 1)
    payload = F.substring(block, F.length(http) + F.lit(5), F.length(block))
    number = lambda name: F.regexp_extract(F.coalesce(_header(name), F.lit("")), r"urn:page:(-?\d+)", 1).try_cast("long")
    response = _header("WARC-Type") == "response"
    stated = F.regexp_extract(http, r"(?i)\nContent-Length: *(\d+)", 1).try_cast("long")
    fields = [
        number("WARC-Record-ID").alias("page_id"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.when(response, F.octet_length(payload)).otherwise(stated).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1(payload)).otherwise(F.replace(_header("WARC-Payload-Digest"), F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
    ]
    return fields + [F.when(response, payload).alias("payload")] * keep_payload


def chain(candidates: DataFrame) -> DataFrame:
    """The candidates that can be reached from the start of their file.

    ``candidates`` has file, start and next (both byte offsets).  Pointer jumping: each round follows links twice as
    long as the round before, so a file of n records takes about log2(n) rounds.  Returns file and start.
    """
    reached = candidates.where("start = 0").select("file", "start")
    jumps, known = candidates.select("file", "start", "next"), -1
    while True:
        reached = written(reached, "records")
        if (count := reached.count()) == known:
            return reached
        known = count
        onward = jumps.join(reached, ["file", "start"]).select("file", F.col("next").alias("start"))
        onward = onward.join(candidates.select("file", "start"), ["file", "start"], "left_semi")
        reached = reached.unionByName(onward).distinct()
        after = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = written(jumps.join(after, ["file", "next"]).select("file", "start", F.col("beyond").alias("next")), "jumps")


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """Records of uncompressed WARC files of HTTP responses with ``urn:page:`` identifiers.

    Returns page_id, url, record_type, refers_to, payload_bytes and payload_digest (bare hexadecimal SHA-1), the last
    two of the full payload, computed from it where the record holds it; with ``payload``, also the text.  Magic lines
    inside payloads are payload.  An unreadable header ends its file's chain.  Empty files have no records.
    """
    pieces = _pieces(spark, path)
    header_bytes = F.octet_length(F.substring_index("text", BREAK, 1)) + 4
    length = _header("Content-Length").try_cast("long")
    facts = _fields(payload)
    whole = F.octet_length("text") == header_bytes + length + 4
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payload
    found = written(
        pieces.select(
            "file",
            "place",
            "mark",
            F.octet_length("text").cast("long").alias("bytes"),
            (header_bytes + length + 4).cast("long").alias("declared"),
            F.when(F.coalesce(whole, F.lit(False)), F.struct(*facts)).alias("record"),
        ),
        "record-candidates",
    )
    in_file = Window.partitionBy("file").orderBy("place")
    sep = len(MAGIC)
    # the first piece of a file lies before its first magic line and is empty; a piece's record starts at that line
    placed = found.withColumn("start", F.sum(F.col("bytes") + sep).over(in_file) - F.col("bytes") - 2 * sep)
    placed = written(placed.where("start >= 0").withColumn("next", F.col("start") + F.col("declared") + sep), "placed-candidates")
    starts = chain(placed.where("next IS NOT NULL").select("file", "start", "next")).withColumn("on_chain", F.lit(True))
    owned = placed.join(starts, ["file", "start"], "left").withColumn(
        "owner", F.last(F.when(F.col("on_chain"), F.col("start")), True).over(Window.partitionBy("file").orderBy("start"))
    )
    single = owned.where("on_chain AND record IS NOT NULL").select("record.*")
    # records whose payload holds magic lines are put together from their pieces
    cut = owned.where("owner IS NOT NULL").groupBy("file", "owner").agg(
        F.count("*").alias("pieces"), F.collect_list(F.struct("place", "mark")).alias("parts")
    )
    cut = written(cut.where("pieces > 1").select("file", "owner", F.inline("parts")), "cut-records")
    texts = pieces.join(cut.select("file", "mark").distinct(), ["file", "mark"], "left_semi").dropDuplicates(["file", "mark"])
    joined = (
        cut.join(texts.select("file", "mark", "text"), ["file", "mark"])
        .groupBy("file", "owner")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("place", "text")))["text"], MAGIC).alias("text"))
    )
    return single.unionByName(joined.select(*_fields(payload)).select(*names))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
