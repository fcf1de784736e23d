"""Remove boilerplate lines that repeat across a site's pages. Implemented entirely in Spark SQL."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import let, coalesce_blank
from foliograph.llm.dom import TAG_KINDS
from foliograph.llm.frames import MAX_BROADCAST_ROWS
from foliograph.sources.scratch import materialize

# Sites rotate their teasers and footers, so even a line on just 1% of pages is rarely content.
MAX_RATIO = 0.01
MIN_PAGES = 3

_BLOCK_TAGS = "|".join(["br", "hr", *" ".join(TAG_KINDS.values()).split()])
_LINE_ENDING_MARKUP = rf"(?is)<(?:/?(?:{_BLOCK_TAGS})\b[^>]*+>?|(script|style|title)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
# Named HTML entities, plus the numeric ones that browsers decode as Windows-1252 rather than as code points.
_REFERENCES = {name: text for name, text in html5.items() if name.endswith(";")}
_REFERENCES |= {str(code): unescape(f"&#{code};") for code in range(128, 160)}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or '' if it has no host."""
    return F.lower(
        F.regexp_extract(
            coalesce_blank(url),
            r"\A\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
            1,
        )
    )


def extract_visible_lines(html: Column | str) -> Column:
    """Strip HTML markup and decode entities, putting each block element on its own line."""
    blocks = F.regexp_replace(html, _LINE_ENDING_MARKUP, "\n")
    lines = F.split(
        decode_html_entities(F.regexp_replace(blocks, r"<[a-zA-Z/!?][^>]*+>?", "")),
        "\n",
    )
    return F.array_join(F.filter(lines, lambda line: _trim_line(line) != ""), "\n")


def decode_html_entities(text: Column) -> Column:
    """Decode named and numeric entities that end in ';', so that lines compare equal regardless of escaping.

    Unknown names are left unchanged, and invalid code points become U+FFFD.
    """

    def replace_entity(part: Column, name: Column) -> Column:
        replaced = F.concat(
            F.when(name != "", _decode_entity(name)), F.substr(part, F.length(name) + 1)
        )
        return F.coalesce(replaced, F.concat(F.lit("&"), part))

    def decode_part(part: Column, idx: Column) -> Column:
        name = F.regexp_extract(
            part, r"\A(?:\w{1,32}|#\d{1,9}|#[xX]\p{XDigit}{1,8});", 0
        )
        return F.when(idx == 0, part).otherwise(
            let(name, lambda entity: replace_entity(part, entity))
        )

    return F.array_join(F.transform(F.split(text, "&"), decode_part), "")


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return (host, line_hash, n_pages, host_pages) for lines on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages; otherwise a host with one or two pages would lose all its
    text. Only hashes are shuffled, after map-side partial aggregation.
    """
    # Add a null sentinel hash to every page to count each host's pages in the same pass.
    hashes = F.array_union(
        F.transform(F.split(coalesce_blank("text"), "\n"), _line_hash),
        F.array(F.lit(None)),
    )
    lines = pages.select(
        coalesce_blank("host").alias("host"), F.explode(hashes).alias("line_hash")
    )
    counts = lines.groupBy("host", "line_hash").agg(F.count("*").alias("n_pages"))
    counts = materialize(counts.filter(F.col("n_pages") >= min_pages))
    host_totals = counts.filter("line_hash IS NULL").select(
        "host", F.col("n_pages").alias("host_pages")
    )
    repeated_lines = counts.filter("line_hash IS NOT NULL").join(host_totals, "host")
    return repeated_lines.filter(F.col("n_pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines flagged by `find_boilerplate_lines` from (host, text, ...) rows, and add n_lines and n_dropped.

    Lines are split on LF and compared after trimming spaces, tabs and CR. Blank lines and lines exactly at `max_ratio`
    are always kept, and line order is preserved. Every row counts as a page, including duplicates, and a line counts
    once per page. A null host is treated as ''. Null text stays null and, like empty text, has zero lines. Other
    columns pass through, but existing n_lines and n_dropped columns are overwritten. Empty input produces empty output.

    A host has at most 1 / max_ratio times as many boilerplate lines as its average page has lines, so they fit in one
    row regardless of its page count. This lookup table is broadcast when small enough, which avoids shuffling the text.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    by_host = find_boilerplate_lines(pages, max_ratio, min_pages).groupBy("host")
    host_hashes = materialize(
        by_host.agg(F.sort_array(F.collect_list("line_hash")).alias("boilerplate"))
    )
    if (
        host_hashes.agg(F.sum(F.size("boilerplate"))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        host_hashes = F.broadcast(host_hashes)

    # Make temporary column names longer than any input column name to avoid collisions.
    tmp_prefix = "_" * (max(map(len, pages.columns)) + 1)
    host_hashes = host_hashes.toDF(f"{tmp_prefix}host", f"{tmp_prefix}hashes")

    def is_content(line: Column) -> Column:
        return ~let(
            _line_hash(line),
            lambda line_hash: _sorted_array_contains(
                F.col(f"{tmp_prefix}hashes"), line_hash
            ),
        )

    df = pages.join(
        host_hashes, coalesce_blank("host") == F.col(f"{tmp_prefix}host"), "left"
    )
    df = df.withColumn(
        f"{tmp_prefix}all",
        F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array()),
    )
    output_columns = {
        "text": F.when(F.col("text").isNotNull(), F.array_join(tmp_prefix, "\n")),
        "n_lines": F.size(f"{tmp_prefix}all"),
        "n_dropped": F.size(f"{tmp_prefix}all") - F.size(tmp_prefix),
    }
    df = df.withColumn(tmp_prefix, F.filter(f"{tmp_prefix}all", is_content))
    return df.withColumns(output_columns).drop(
        tmp_prefix, f"{tmp_prefix}all", *host_hashes.columns
    )


def _decode_entity(name: Column) -> Column:
    digits = F.btrim(name, F.lit("#xX;"))
    number = F.when(F.lower(name).startswith("#x"), F.conv(digits, 16, 10)).when(
        name.startswith("#"), digits
    )

    def resolve_entity(code: Column) -> Column:
        entity_map = F.from_json(F.lit(json.dumps(_REFERENCES)), "map<string,string>")
        is_valid_code_point = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        decoded_char = F.when(
            is_valid_code_point,
            F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
        )
        mapped_text = F.try_element_at(
            entity_map, F.coalesce(code.cast("string"), name)
        )
        return F.coalesce(mapped_text, decoded_char.when(code.isNotNull(), "\ufffd"))

    return let(number.try_cast("bigint"), resolve_entity)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    return let(
        _trim_line(line), lambda content: F.when(content != "", F.xxhash64(content))
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains `value` using binary search. Returns false if either is null."""

    def search_step(idx: Column, bit: Column) -> Column:
        next_idx = idx + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, next_idx) <= value, next_idx).otherwise(idx)

    bits = F.sequence(F.ceil(F.log2(F.array_size(sorted_array))), F.lit(0))
    return F.coalesce(
        F.get(sorted_array, F.aggregate(bits, F.lit(0), search_step)) == value,
        F.lit(False),
    )
