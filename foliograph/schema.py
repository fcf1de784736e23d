"""The graph's labels, keys and properties, and the schemas of its tables."""

from dataclasses import dataclass

ID_TRIPLE = ["pmid", "pmc", "doi"]
ARTICLE_FIELDS = [*ID_TRIPLE, "full_title", "publication_year"]
AUTHOR_NAME = ["sur_name", "first_name"]
AUTHOR_KEY = [*AUTHOR_NAME, "affiliation"]
KEYWORD_KEY = ["keyword", "tag"]


@dataclass(frozen=True, eq=False)
class VertexKind:
    """A vertex type, defined by its label, GraphSON id prefix and natural key."""

    label: str
    prefix: str
    key: list[str]
    key_is_unique: bool

    @property
    def id(self) -> str:
        return f"{self.label}_id"

    @property
    def table(self) -> str:
        return f"{self.label}_vertices"


@dataclass(frozen=True, eq=False)
class EdgeKind:
    """An edge type. Every edge connects a `source` vertex to an article and has one integer weight."""

    label: str
    source: VertexKind
    weight_column: str
    weight_property: str

    @property
    def table(self) -> str:
        return f"{self.label}_edges"


ARTICLE = VertexKind("article", "art-", ["pmc", "pmid", "doi"], key_is_unique=True)
AUTHOR = VertexKind("author", "author-", AUTHOR_KEY, key_is_unique=False)
KEYWORD = VertexKind("keyword", "keyword-", KEYWORD_KEY, key_is_unique=True)
VERTEX_KINDS = [ARTICLE, AUTHOR, KEYWORD]
VERTEX_LABELS = [kind.label for kind in VERTEX_KINDS]

WROTE = EdgeKind("wrote", AUTHOR, weight_column="priority", weight_property="priority")
PRESENT_IN = EdgeKind(
    "present_in", KEYWORD, weight_column="term_count", weight_property="count"
)
EDGE_KINDS = [WROTE, PRESENT_IN]
EDGE_LABELS = [kind.label for kind in EDGE_KINDS]
EDGE_ENDPOINTS = [
    (edge, vertex) for edge in EDGE_KINDS for vertex in (edge.source, ARTICLE)
]

# Optional table, present when authors are identified by name and can have multiple affiliations.
FURTHER_AFFILIATIONS = "further_affiliations"

STRING_PROPERTIES = [*ARTICLE_FIELDS, *KEYWORD_KEY, *AUTHOR_KEY, "affiliations"]


def string_columns_ddl(column_names: list[str]) -> str:
    """Return a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in column_names)


TABLE_SCHEMAS = {
    "article_files": "file_id bigint, file_path string, content binary, received_at timestamp",
    "parsed_articles": (
        f"record_id bigint, {string_columns_ddl(ARTICLE_FIELDS)}, abstract string, "
        "author_list array<array<string>>, affiliation_list array<array<string>>, "
        "journal string, received_at timestamp"
    ),
    "edge_files": "file_id bigint, file_name string, body string",
    "graphson_lines": "line_id bigint, file_name string, line string",
    "article_vertices": f"article_id bigint, {string_columns_ddl(ARTICLE_FIELDS)}, loaded_at timestamp",
    "author_vertices": f"author_id bigint, {string_columns_ddl(AUTHOR_KEY)}, person_code string",
    FURTHER_AFFILIATIONS: f"author_id bigint, {string_columns_ddl(AUTHOR_KEY)}",
    "keyword_vertices": "keyword_id bigint, keyword string, tag string",
    "wrote_edges": "edge_id bigint, author_id bigint, article_id bigint, priority int, loaded_at timestamp",
    "present_in_edges": (
        "edge_id bigint, keyword_id bigint, article_id bigint, term_count int, loaded_at timestamp"
    ),
    "lookup_requests": (
        f"request_id bigint, kind string, {string_columns_ddl([*KEYWORD_KEY, *AUTHOR_KEY, *ID_TRIPLE])}, "
        "search_text string"
    ),
    "tagged_sentences": (
        "sentence_id bigint, held_out boolean, tokens array<struct<token: string, tag: string>>"
    ),
    "stop_words": "word string",
}
