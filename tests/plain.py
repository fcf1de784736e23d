"""Pure-Python reference implementations of the jobs, for results that SQL can't express. Favors clarity over speed."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import regex

from foliograph.schema import ARTICLE_FIELDS, ID_TRIPLE
from tests.support import stored


def parse_xml(content: bytes | None) -> dict:
    """Parse article XML into its fields and `authors`, or return the `reason` it was rejected.

    Each author is a (sur_name, first_name, first_given, affiliation) tuple.
    """
    if not content:
        return {"reason": "empty"}
    try:
        source = content.decode("utf-8-sig")
        root = minidom.parseString(
            regex.sub("<!DOCTYPE[^>]*>", "", source, count=1)
        ).documentElement
    except UnicodeDecodeError:
        return {"reason": "encoding"}
    except ExpatError:
        return {"reason": "malformed"}
    if root.tagName != "article":
        return {"reason": "not_article"}

    def find_in_meta(path: str, *attribute_filter: str) -> list:
        return _find_elements(root, f"front/article-meta/{path}", *attribute_filter)

    def parse_author(contrib) -> tuple:
        given_names = [
            _first_text([name]) for name in _find_elements(contrib, "name/given-names")
        ]
        xrefs = _find_elements(contrib, "xref", "ref-type", "aff")
        affiliation = (
            _first_text(find_in_meta("aff", "id", xrefs[0].getAttribute("rid")))
            if xrefs
            else ""
        )
        first_name = " ".join(given_names) if all(given_names) else ""
        return (
            _first_text(_find_elements(contrib, "name/surname")),
            first_name,
            "".join(given_names[:1]),
            affiliation,
        )

    return {
        "reason": None,
        **{
            name: _first_text(find_in_meta("article-id", "pub-id-type", name))
            for name in ID_TRIPLE
        },
        "full_title": _first_text(find_in_meta("title-group/article-title")),
        "publication_year": _first_text(find_in_meta("pub-date/year")),
        "abstract": _first_text(find_in_meta("abstract")),
        "authors": [
            parse_author(contrib)
            for contrib in find_in_meta(
                "contrib-group/contrib", "contrib-type", "author"
            )
        ],
    }


def parse_delivered_files(data_dir: str) -> list[dict]:
    """Return each `article_files` row merged with its `parse_xml` result, oldest first."""
    files = sorted(
        stored(data_dir, "article_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    )
    return [file | parse_xml(file["content"]) for file in files]


def get_readable_files(data_dir: str) -> list[dict]:
    return [file for file in parse_delivered_files(data_dir) if file["reason"] is None]


def stop_words(data_dir: str) -> set[str]:
    return {row["word"] for row in stored(data_dir, "stop_words")}


def keywords(abstract: str | None, stop_word_set: set[str]) -> Counter:
    return Counter(
        word
        for word in regex.findall(r"[\p{L}\p{N}]+", abstract or "")
        if word.lower() not in stop_word_set
    )


def shape_tag(word: str) -> str:
    tags_by_pattern = {
        "[0-9]+": "CD",
        r"\p{Lu}.*": "NNP",
        ".*ing": "VBG",
        ".*ed": "VBD",
        ".*ly": "RB",
        ".*": "NN",
    }
    return next(
        tag
        for pattern, tag in tags_by_pattern.items()
        if regex.fullmatch(pattern, word)
    )


def get_latest_revisions(files: list[dict]) -> dict[tuple, dict]:
    """Deduplicate files by the five-field article key, keeping the last occurrence."""
    return {tuple(file[name] for name in ARTICLE_FIELDS): file for file in files}


def expected_build_edges(files: list[dict], stop_word_set: set[str]) -> list[tuple]:
    """Return the expected edges as (edge label, source label, source key, article key, weight).

    `files` must be readable and sorted oldest first.
    """
    edges = []
    for article_key, file in get_latest_revisions(files).items():
        for priority, author in enumerate(file["authors"] or [("", "")], 1):
            edges.append(("wrote", "author", author[:2], article_key, priority))
        counts = {
            (word, shape_tag(word)): n
            for word, n in keywords(file["abstract"], stop_word_set).items()
        }
        for keyword, n in (counts or {("", ""): 0}).items():
            edges.append(("present_in", "keyword", keyword, article_key, n))
    return edges


def expected_build_vertices(data_dir: str) -> list[tuple]:
    """Return the expected vertices of the graph built from all delivered files.

    Each vertex is a (label, natural key, n_wrote, n_present_in, priority_sum, count_sum) tuple.
    """
    weights = defaultdict(lambda: {"wrote": [], "present_in": []})
    for label, source_label, source_key, article_key, weight in expected_build_edges(
        get_readable_files(data_dir), stop_words(data_dir)
    ):
        weights[source_label, "\x1f".join(source_key)][label].append(weight)
        weights["article", "\x1f".join(article_key)][label].append(weight)
    return [
        (*vertex, *map(len, edges.values()), *map(sum, edges.values()))
        for vertex, edges in weights.items()
    ]


def expected_ingest_edges(files: list[dict]) -> list[tuple]:
    """Return the distinct (ID triple, sur_name, first given name, affiliation, priority) rows for readable files."""
    edges = {
        (
            *[file[name] for name in ID_TRIPLE],
            sur_name,
            first_given,
            affiliation,
            priority,
        )
        for file in files
        for priority, (sur_name, _, first_given, affiliation) in enumerate(
            file["authors"], 1
        )
    }
    return list(edges)


def expected_stream_articles(data_dir: str) -> list[tuple]:
    """Return the expected `XmlIngest` article rows after all delivered files have been ingested."""
    files_by_key = defaultdict(list)
    stop_word_set = stop_words(data_dir)
    for file in get_readable_files(data_dir):
        files_by_key[tuple(file[name] for name in ID_TRIPLE)].append(file)
    return [
        (
            *id_triple,
            len(files),
            *[
                files[-1][name]
                for name in ("file_id", "received_at", "full_title", "publication_year")
            ],
            len(files[-1]["authors"]) or 1,
            len(keywords(files[-1]["abstract"], stop_word_set)) or 1,
        )
        for id_triple, files in files_by_key.items()
        if any(id_triple)
    ]


def get_earliest_edges(data_dir: str) -> list[dict]:
    """Return the earliest `wrote_edges` row for each author, article and priority."""
    rows = sorted(
        stored(data_dir, "wrote_edges"),
        key=lambda row: (row["loaded_at"], row["edge_id"]),
        reverse=True,
    )
    return list(
        {
            (row["author_id"], row["article_id"], row["priority"]): row for row in rows
        }.values()
    )


def assert_edges_listed_at_both_endpoints(lines: list[str]) -> None:
    """Assert that each edge in a GraphSON dump has a unique ID and one identical entry at each endpoint."""
    out_edges, in_edges = [], []
    for vertex in map(json.loads, lines):
        for label, edges in vertex["outE"].items():
            out_edges += [
                (edge["id"], vertex["id"], label, edge["inV"], edge["properties"])
                for edge in edges
            ]
        for label, edges in vertex["inE"].items():
            in_edges += [
                (edge["id"], edge["outV"], label, vertex["id"], edge["properties"])
                for edge in edges
            ]
    assert len({edge[0] for edge in out_edges}) == len(out_edges)
    assert sorted(out_edges) == sorted(in_edges)


def author_entries(record: dict) -> list[tuple[str, str, str]]:
    """Return (sur_name, first_name, affiliation) for each author of a parsed article."""
    entries = []
    for entry in record["author_list"] or []:
        entry = entry or [None]
        matches = [
            (*pair, None)[1]
            for pair in record["affiliation_list"] or []
            if pair and pair[0] == entry[-1]
        ]
        affiliation = matches[0] if matches and entry[-1] is not None else None
        entries.append(
            (
                entry[0] or "",
                "" if None in entry[1:-1] else " ".join(entry[1:-1]),
                affiliation or "",
            )
        )
    return entries


def find_connected_components(nodes: Iterable, are_adjacent: Callable) -> list[list]:
    """Find connected components by brute-force pairwise comparison."""
    components, unvisited = [], list(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            component += [node for node in unvisited if are_adjacent(member, node)]
            unvisited = [node for node in unvisited if not are_adjacent(member, node)]
        components.append(component)
    return components


def named_authors(data_dir: str) -> dict[int, dict]:
    authors = stored(data_dir, "author_vertices")
    return {
        author["author_id"]: author
        for author in authors
        if author["sur_name"] or author["first_name"]
    }


def count_coauthorships(
    data_dir: str, article_ids: set[int] | None = None
) -> dict[int, Counter]:
    """Count the articles each named author shares with each co-author, optionally limited to `article_ids`."""
    coauthor_counts = {author_id: Counter() for author_id in named_authors(data_dir)}
    authors_by_article = defaultdict(set)
    for edge in stored(data_dir, "wrote_edges"):
        if edge["author_id"] in coauthor_counts and (
            article_ids is None or edge["article_id"] in article_ids
        ):
            authors_by_article[edge["article_id"]].add(edge["author_id"])
    for author_ids in authors_by_article.values():
        for author_id in author_ids:
            coauthor_counts[author_id].update(author_ids - {author_id})
    return coauthor_counts


def _find_elements(
    node, path: str, attribute: str | None = None, value: str | None = None
) -> list:
    matches = [node]
    for tag in path.split("/"):
        matches = [
            child
            for parent in matches
            for child in parent.childNodes
            if child.nodeName == tag
        ]
    return [
        element
        for element in matches
        if attribute is None or element.getAttribute(attribute) == value
    ]


def _first_text(elements: list) -> str:
    def extract_text(node) -> str:
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            return node.data
        return "".join(map(extract_text, node.childNodes)) + (
            " " if node.nodeName in ("p", "title") else ""
        )

    return (
        regex.sub(r"[ \t\r\n]+", " ", extract_text(elements[0])).strip(" ")
        if elements
        else ""
    )
