"""Parse JATS article XML into the `parsed_articles` schema.

Spark's XML functions either drop the text around inline markup, or fail the task on a malformed file and load the
external DTD of a valid one. Each Arrow batch is therefore parsed with expat, which fetches no external resources.
"""

import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foliograph.functions.values import any_non_empty
from foliograph.schema import ARTICLE_FIELDS, ID_TRIPLE
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store

TEXT_FIELDS = [*ARTICLE_FIELDS, "abstract"]
LIST_FIELDS = ["author_list", "affiliation_list"]

_DOCUMENT_TYPE = pa.struct(
    [(name, pa.string()) for name in ["reason", *TEXT_FIELDS]]
    + [(name, pa.list_(pa.list_(pa.string()))) for name in LIST_FIELDS]
)
_SPACES = re.compile("  +")
_CUSTOM_ENTITY = re.compile(rb"&(?!amp;|lt;|gt;|quot;|apos;)([^#\s;&<>]+);")
_VERBATIM = re.compile(
    rb"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:]]>|\Z)|<\?.*?(?:\?>|\Z)", re.DOTALL
)


def parse_files(files: DataFrame, require_id: bool = False) -> DataFrame:
    """Parse the `content` column of each file without failing the job on invalid input.

    Adds n_bytes and either the document fields or a rejection `reason`: 'empty', 'encoding',
    'malformed', 'not_article' or, with `require_id`, 'no_id' when pmid, pmc and doi are all blank.
    The raw content is retained only for unreadable files.
    """
    # Marked nondeterministic only to prevent filter pushdown from evaluating the UDF twice per file.
    parse_udf = F.arrow_udf(
        _parse_batch, from_arrow_type(_DOCUMENT_TYPE)
    ).asNondeterministic()
    parsed = files.withColumn("document", parse_udf("content")).select(
        *files.columns, "document.*"
    )
    if require_id:
        parsed = parsed.withColumn(
            "reason", F.coalesce("reason", F.when(~any_non_empty(ID_TRIPLE), "no_id"))
        )
    return parsed.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint"),
            "content": F.when(F.col("reason").isNotNull(), F.col("content")),
        }
    )


def get_readable_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed articles, with file_id renamed to record_id."""
    return parsed.where("reason IS NULL").selectExpr(
        "file_id AS record_id", *TEXT_FIELDS, *LIST_FIELDS, "received_at"
    )


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files to quarantine, with their rejection reason and raw content."""
    return parsed.where("reason IS NOT NULL").select(
        "file_id", "file_path", "n_bytes", "reason", "content"
    )


def parse_and_save_files(files: DataFrame, store: Store) -> DataFrame:
    """Parse each file once, publish `parsed_articles` and `unreadable_files`, and return the parsed articles."""
    parsed = materialize(parse_files(files))
    tables = {
        "parsed_articles": get_readable_records(parsed),
        "unreadable_files": unreadable_files(parsed),
    }
    return store.write_all(tables)["parsed_articles"]


def _parse_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_document(content.as_py()) for content in contents], _DOCUMENT_TYPE
    )


def _parse_document(content: bytes | None) -> dict:
    if not content:
        return {"reason": "empty"}
    try:
        root = _parse_front_matter(content)
    except UnicodeDecodeError:
        return {"reason": "encoding"}
    except expat.ExpatError:
        return {"reason": "malformed"}
    if root.tag != "article":
        return {"reason": "not_article"}

    for block in [*root.iter("p"), *root.iter("title")]:
        block.tail = " " + (block.tail or "")
    meta = _find_by_path([root], "front", "article-meta")
    ids = _find_by_path(meta, "article-id")
    authors = _filter_by_attribute(
        _find_by_path(meta, "contrib-group", "contrib"), "contrib-type", "author"
    )
    return {
        **{
            name: _first_text(_filter_by_attribute(ids, "pub-id-type", name))
            for name in ID_TRIPLE
        },
        "full_title": _first_text(_find_by_path(meta, "title-group", "article-title")),
        "publication_year": _first_text(_find_by_path(meta, "pub-date", "year")),
        "abstract": _first_text(_find_by_path(meta, "abstract")),
        "author_list": [_parse_author_entry(author) for author in authors],
        "affiliation_list": [
            [aff.get("id"), _first_text([aff])] for aff in _find_by_path(meta, "aff")
        ],
    }


def _parse_front_matter(content: bytes) -> Element:
    """Return the root element with its children up to the last `front`. The whole file must be well-formed."""
    text = content.decode("utf-8")
    # Reject custom entities, which cannot be resolved without a DTD. Expat would skip or expand them.
    if _CUSTOM_ENTITY.search(content) and _CUSTOM_ENTITY.search(
        _VERBATIM.sub(b" ", content)
    ):
        raise expat.ExpatError("custom entity")
    # NUL bytes near the start would make expat detect the encoding as UTF-16.
    if "\0" in text:
        raise expat.ExpatError("zero byte")

    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = parser.specified_attributes = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data

    # The body and references make up most of an article, so check their well-formedness without building a tree.
    front, front_end, rest = content.rpartition(b"</front")
    parser.Parse(front, False)
    if len(document):
        parser.StartElementHandler = parser.EndElementHandler = (
            parser.CharacterDataHandler
        ) = None
    parser.Parse(front_end + rest, True)
    return document[0]


def _parse_author_entry(author: Element) -> list[str | None]:
    """Return [surname, given names..., affiliation key], with None for an empty given name or a missing key."""
    names = author.findall("name")
    given_names = [
        _first_text([name]) or None for name in _find_by_path(names, "given-names")
    ]
    aff_refs = _filter_by_attribute(author.findall("xref"), "ref-type", "aff")
    return [
        _first_text(_find_by_path(names, "surname")),
        *given_names,
        aff_refs[0].get("rid") if aff_refs else None,
    ]


def _find_by_path(elements: list[Element], *tags: str) -> list[Element]:
    for tag in tags:
        elements = [child for element in elements for child in element.findall(tag)]
    return elements


def _filter_by_attribute(
    elements: list[Element], attribute: str, value: str
) -> list[Element]:
    return [element for element in elements if element.get(attribute) == value]


def _first_text(elements: list[Element]) -> str:
    """Return all text in the first element with XML whitespace collapsed, or '' if there are no elements."""
    if not elements:
        return ""
    text = (
        "".join(elements[0].itertext())
        .replace("\t", " ")
        .replace("\r", " ")
        .replace("\n", " ")
    )
    return _SPACES.sub(" ", text).strip(" ")
