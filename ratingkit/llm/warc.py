"""Writing pages as WARC archives, and reading archives in parallel whatever their payloads hold.

Archives are uncompressed, so that large files are read in blocks by many tasks. The line
that begins a record may also occur inside a payload, so a task can't tell records from
look-alikes. Each task therefore emits candidates: where the line occurs, and where the next
record would begin by the length in its header. A file's first record is real, and so is
the successor of a real one. The chain is followed inside each block first, then from block
to block by pointer jumping, which doubles the distance with each round. Candidates off the
chain are payload, and go back into the record that holds them.

Pages with equal payloads are stored once: that with the smallest ``page_id`` is written as
a ``response``, the others as ``revisit`` records that refer to it.

Defined results: a null html is an empty payload. Rows that repeat the smallest ``page_id``
of equal payloads are all responses; a null ``page_id`` counts as larger than any other, and
payloads that only such pages have are all responses. A null url leaves out its header. An
empty table gives an empty archive and no records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.common import broadcast_if_small, stored
from ratingkit.plans.workspace import cut_lineage

BEGIN = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
CAPTURED_AT = "2026-01-01T00:00:00Z"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hexadecimal digits are 4 of its digits."""
    code = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(code, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, captured_at: str = CAPTURED_AT) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` into new files in ``folder``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    shared = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")
    )
    rows = rows.join(broadcast_if_small(cut_lineage(shared.where("n > 1").drop("n"))), "digest", "left")
    # Payloads below the limit never equal longer ones, so they find no partner here.
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(BREAK)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_page"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    record = F.concat(F.lit(BEGIN), header, F.lit(BREAK), block)
    # Two line breaks end a record, so they are the separator of the text writer.
    rows.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    """``file, block, at, next, size, chunk``: what follows each begin line, up to the next one.

    ``at`` and ``next`` count bytes from the first line of the block.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, offset = None, 0
        for batch in batches:
            ats, nexts, sizes = [], [], []
            for file, block, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                if place != (file, block):
                    place, offset = (file, block), 0
                head, _, _ = chunk.partition(BREAK.encode())
                length = next((x.split(b":", 1)[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), b"")
                successor = None
                if length.strip().isdigit():
                    successor = offset + len(head) + int(length) + 2 * len(BREAK) + len(BEGIN)
                ats.append(offset)
                nexts.append(successor)
                sizes.append(len(chunk) + len(BEGIN))
                offset += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(ats, pa.int64()), pa.array(nexts, pa.int64()), pa.array(sizes, pa.int64()), batch.column(2)],
                ["file", "block", "at", "next", "size", "chunk"],
            )

    lines = spark.read.option("lineSep", BEGIN).text(folder)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    return lines.mapInArrow(scan, "file string, block bigint, at bigint, next bigint, size bigint, chunk binary")


def _exits(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """For each candidate of a block, where the chain from it first leaves the block."""
    leaves: dict[int, int | None] = {}
    for at, successor in sorted(zip(group["at"].to_pylist(), group["next"].to_pylist()), reverse=True):
        leaves[at] = leaves.get(successor, successor)
    return pa.table([pa.array([key[0].as_py()] * len(leaves)), pa.array(leaves, pa.int64()), pa.array(leaves.values(), pa.int64())], ["file", "at", "exit"])


def _walk(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """The candidates of a block on the chain from its entry."""
    successor = dict(zip(group["at"].to_pylist(), group["next"].to_pylist()))
    at, found = group["entry"][0].as_py(), []
    while at in successor:
        found.append(at)
        at = successor[at]
    return pa.table([pa.array([key[0].as_py()] * len(found), pa.string()), pa.array(found, pa.int64())], ["file", "at"])


def _on_chain(nodes: DataFrame) -> DataFrame:
    """``file, at`` of the candidates reachable from the first record of their file."""
    exits = cut_lineage(nodes.groupBy("file", "block").applyInArrow(_exits, "file string, at bigint, exit bigint"))
    reached = exits.where(F.col("at") == len(BEGIN)).select("file", "at")
    jumps = exits.where("exit IS NOT NULL")
    while True:
        step = reached.join(jumps, ["file", "at"]).select("file", F.col("exit").alias("at"))
        new = step.distinct().join(exits, ["file", "at"], "left_semi").join(reached, ["file", "at"], "left_anti")
        new = cut_lineage(new)
        if new.isEmpty():
            break
        reached = reached.union(new)
        a, b = jumps.alias("a"), jumps.alias("b")
        jumps = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col("a.exit") == F.col("b.at"))).select("a.file", "a.at", "b.exit")
        jumps = cut_lineage(jumps)
    entries = reached.join(nodes, ["file", "at"]).select("file", "block", F.col("at").alias("entry"))
    return nodes.join(entries, ["file", "block"]).groupBy("file", "block").applyInArrow(_walk, "file string, at bigint")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, headers MAP, http_headers MAP, payload BINARY`` for each record of the archives in ``folder``."""
    found = stored(_candidates(spark, folder), "warc_candidates")
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    placed = found.join(broadcast_if_small(cut_lineage(bases)), ["file", "block"]).select(
        "file", "block", (F.col("base") + F.col("at")).alias("at"), (F.col("base") + F.col("next")).alias("next"), "chunk"
    )
    nodes = cut_lineage(placed.drop("chunk"))
    chain = _on_chain(nodes).withColumn("real", F.lit(True))
    so_far = Window.partitionBy("file").orderBy("at")
    owner = F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(so_far)
    owners = nodes.join(chain, ["file", "at"], "left").select("file", "at", owner.alias("record"))
    # Look-alikes, and the records that hold them. All other records are complete as they were read.
    inside = cut_lineage(owners.where("record IS NULL OR record <> at"))
    holders = inside.where("record IS NOT NULL").select("file", F.col("record").alias("at"), "record").distinct()
    parts = cut_lineage(inside.union(holders).withColumn("part", F.lit(True)))
    sorted_out = placed.join(broadcast_if_small(parts), ["file", "at"], "left")
    complete = sorted_out.where("part IS NULL").select("file", F.col("at").alias("record"), "chunk")
    pieces = sorted_out.where("part AND record IS NOT NULL").groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("at", "chunk"))).alias("chunks")
    )
    begin = F.lit(BEGIN).cast("binary")
    whole = F.aggregate(
        F.slice("chunks", 2, F.size("chunks")), F.col("chunks")[0]["chunk"], lambda data, x: F.concat(data, begin, x["chunk"])
    )

    @F.arrow_udf("struct<headers:map<string,string>,http_headers:map<string,string>,payload:binary>")
    def parse(records: pa.Array) -> pa.Array:
        out = []
        for record in records.to_pylist():
            head, _, rest = record.partition(BREAK.encode())
            headers = _fields(head)
            http, _, payload = rest[: int(headers["content-length"])].partition(BREAK.encode())
            out.append({"headers": list(headers.items()), "http_headers": list(_fields(http).items()), "payload": payload})
        fields = pa.map_(pa.string(), pa.string())
        return pa.array(out, pa.struct([("headers", fields), ("http_headers", fields), ("payload", pa.binary())]))

    records = complete.union(pieces.select("file", "record", whole))
    parsed = records.select("file", (F.col("record") - len(BEGIN)).alias("offset"), parse.asNondeterministic()("chunk").alias("parsed"))
    return parsed.select("file", "offset", "parsed.*")


def _fields(head: bytes) -> dict[str, str]:
    """Header lines as lower-case names with their values."""
    lines = (x.partition(b":") for x in head.split(b"\r\n") if b":" in x)
    return {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}
