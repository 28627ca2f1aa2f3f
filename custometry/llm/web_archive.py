"""Derived records of a web archive: metadata and plain text of its responses."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>|<[!?/a-zA-Z][^<>]*+>""")
#: The address of a link without quotes, outside other quoted values, or in quotes.
_LINK = re.compile(r"""<a\s(?:(?:[^<>"']|"[^"<>]*"|'[^'<>]*')*?(?<![\w-])href\s*=\s*([^\s"'<>][^\s<>]*)"""
                   r"""|[^<>]*?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'))""", re.I)
#: Elements whose content isn't read, and what ends each; only A-Z have two cases in tag names.
_HIDDEN = {name: re.compile(f"</{name}", re.I | re.A) for name in ("script", "style", "template", "noscript")}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span",
           "strong", "sub", "sup", "time", "u", "var", "wbr"}


def plain_text(page: str) -> str:
    """The readable text of an HTML page, a line for each block; one pass over the page."""
    parts, at = [], 0
    while (start := page.find("<", at)) >= 0:
        parts.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start)
            at = len(page) if end < 0 else end + 3
            continue
        tag = _TAG.match(page, start)
        if not tag:
            parts.append("<")
            at = start + 1
            continue
        at, name = tag.end(), (tag[2] or "").lower()
        if name in _HIDDEN and not tag[1]:
            end = _HIDDEN[name].search(page, at)
            at = end.start() if end else len(page)
        elif name and name not in _INLINE:
            parts.append("\n")
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def _links(page: str) -> list[str]:
    return [html.unescape(next(filter(None, found), "")) for found in _LINK.findall(page)]


def _read_page(pages: pa.Array) -> pa.Array:
    texts, titles, links = [], [], []
    for page in pages:
        page = page.as_py() or ""
        title = re.search(r"<title[^<>]*>([^<]*)", page, re.I)
        texts.append(plain_text(page))
        titles.append(" ".join(html.unescape(title[1]).split()) if title else None)
        links.append(_links(page))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.string()), pa.array(titles, pa.string()), pa.array(links, pa.list_(pa.string()))],
        ["text", "title", "links"])


def digest(block: Column) -> Column:
    """The SHA-1 digest of a text's UTF-8 bytes as a WARC header writes it."""
    return F.concat(F.lit("sha1:"), F.sha1(block.cast("binary")))


def record_id(*parts: Column) -> Column:
    """A record identifier that is the same in every run, in the form of a UUID."""
    hashed = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    cuts = [F.substring(hashed, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response record.

    ``responses`` has the columns record_id, target_uri, date, http_headers (the
    header block of the response), payload (its HTML) and payload_digest. Both
    records name the response in refers_to and carry its address, date and
    payload digest. The metadata record holds the source's headers as fields,
    the page's title and a field for each outgoing link, and names the conversion
    record, which holds the plain text.

    Returns record_id, warc_type, refers_to, target_uri, date, payload_digest,
    content_type, block, block_digest. Null payloads and headers count as empty;
    a missing digest is computed from the payload. Two responses that share an
    identifier give records that share theirs.
    """
    read_page = F.arrow_udf(_read_page, "text string, title string, links array<string>")
    read = responses.select(
        "record_id", "target_uri", "date", F.coalesce("http_headers", F.lit("")).alias("http"),
        F.coalesce("payload_digest", digest(F.coalesce("payload", F.lit("")))).alias("payload_digest"),
        read_page(F.coalesce("payload", F.lit(""))).alias("page"))
    conversion = record_id(F.lit("conversion"), F.col("record_id"))
    one_line = lambda text: F.regexp_replace(text, r"[\r\n]+", " ")
    fields = F.concat(
        F.array(F.concat(F.lit("derived-text: "), conversion)),
        F.transform(F.filter(F.split("http", r"\r?\n"), lambda line: F.length(line) > 0),
                    lambda line: F.concat(F.lit("source-header: "), line)),
        F.when(F.col("page.title").isNotNull(), F.array(F.concat(F.lit("title: "), one_line(F.col("page.title"))))).otherwise(F.array().cast("array<string>")),
        F.transform("page.links", lambda link: F.concat(F.lit("outlink: "), one_line(link))))
    record = lambda kind, name, content, block: F.struct(
        name.alias("record_id"), F.lit(kind).alias("warc_type"), F.lit(content).alias("content_type"), block.alias("block"))
    both = F.array(
        record("metadata", record_id(F.lit("metadata"), F.col("record_id")), "application/warc-fields",
               F.concat(F.array_join(fields, "\r\n"), F.lit("\r\n"))),
        record("conversion", conversion, "text/plain; charset=utf-8", F.col("page.text")))
    return (read.select("*", F.explode(both).alias("made"))
            .select("made.record_id", "made.warc_type", F.col("record_id").alias("refers_to"), "target_uri", "date",
                    "payload_digest", "made.content_type", "made.block", digest(F.col("made.block")).alias("block_digest")))


def warc_record(version: str = "WARC/1.1") -> Column:
    """The text of a whole WARC record, without the two line ends that close it.

    Written as text with the line separator ``\\r\\n\\r\\n``, records make a WARC file.
    """
    headers = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
               "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Payload-Digest": "payload_digest",
               "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
    lines = [F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(column))) for name, column in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit(version), *lines, size), F.lit("\r\n\r\n"), F.col("block"))


def write_records(records: DataFrame, path: str) -> None:
    """Write records to a new folder of gzipped WARC files."""
    records.select(warc_record().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
