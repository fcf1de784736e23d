"""Generate a small dataset from a few edge-case values, so that key collisions and nulls are frequent.

All data is synthetic, including the malformed files and lines.
"""

import json
from functools import partial
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

from tests.support import at, write_table

WORDS = [
    "cell",
    "Cell",
    "CELL",
    "cells",
    "Zürich",
    "zürich",
    "β2",
    "42",
    "٤٢",
    "细胞",
    "folding",
    "folded",
    "rarely",
    "FOLDING",
    "the",
    "The",
    "of",
    "a_b",
    "50%",
    "éte",
    "𝒳ray",
]
NAMES = [None, "", "Ab", "A", "bc", "c", "AB", "Ab ", "O'Né", 'Q"\\', "Li", "Li", "Li"]
AFFILIATIONS = [
    None,
    "",
    "Lab, Oslo",
    "Lab, Rome",
    "lab, oslo",
    "École Li",
    "𝒳 Unit",
    "￠ Unit",
]
AFFILIATION_KEYS = [None, "R1", "R5", "R6"]
IDS = [None, "", "", "1", "2", "01", " 1", "10.1/a", "10.1/A"]
YEARS = [
    None,
    "",
    "2019a",
    " 2019",
    "2019\n",
    "n.d.",
    "0000",
    "2016",
    "2017",
    "2018",
    "2019",
    "2020",
    "2021",
]
WEIGHTS = [None, -1, 0, 1, 1, 2, 2, 3, 5, 2**31 - 1]
RAW_WEIGHTS = [
    None,
    "",
    "1",
    "1",
    1,
    2,
    "2",
    "-3",
    "007",
    "2.0",
    2.5,
    " 1",
    "+1",
    "1\n",
    "9999999999",
    "n/a",
]
LABELS = (
    ["article"] * 3 + ["author"] * 3 + ["keyword"] * 3 + ["Article", "vertex", None]
)
ARTICLE_IDS = range(-5, 60)
AUTHOR_IDS = range(-3, 45)
KEYWORD_IDS = range(-2, 30)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all tables to the output directory and return its path."""
    generator = _RowGenerator(seed)
    tables = {
        "article_files": [generator.article_file(i) for i in range(-3, 120)],
        "parsed_articles": [generator.record(i) for i in range(-3, 150)],
        "edge_files": [(i, "edges.json", generator.edge_file()) for i in range(-1, 40)],
        "graphson_lines": [
            (i, generator.choice(["a", "b"]), generator.line())
            for i in generator.sample(range(-9, 200), 160)
        ],
        "article_vertices": [
            (i, *generator.fields().values(), generator.moment())
            for i in ARTICLE_IDS[:-5]
        ],
        "author_vertices": [
            (i, *generator.author().values(), generator.choice(AFFILIATION_KEYS))
            for i in AUTHOR_IDS[:-4]
        ],
        "keyword_vertices": [
            (i, *generator.keyword().values()) for i in KEYWORD_IDS[:-3]
        ],
        "wrote_edges": generator.edges(AUTHOR_IDS, 260),
        "present_in_edges": generator.edges(KEYWORD_IDS, 900),
        "lookup_requests": [generator.request(i) for i in range(-2, 300)],
        "tagged_sentences": [(i, i % 4 == 0, generator.sentence()) for i in range(60)],
        "stop_words": [("the",), ("of",), ("zürich",)],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


class _RowGenerator(Random):
    def some(self, factory, max_items: int) -> list | None:
        return (
            None
            if self.random() < 0.08
            else [factory() for _ in range(self.randint(0, max_items))]
        )

    def moment(self):
        return at(
            self.choice(
                [0, 0, 1800, 3600, 3600.000001, 7200, 86_399.999999, 86_400, 900_000]
            )
        )

    def text(self, max_words: int) -> str | None:
        words = self.some(
            lambda: self.choice(WORDS) + self.choice([" ", " ", ", ", " ", "\n", "-"]),
            max_words,
        )
        return None if words is None else "".join(words)

    def fields(self) -> dict:
        if self.random() < 0.3:
            return {
                "pmid": "1",
                "pmc": "",
                "doi": None,
                "full_title": "cell",
                "publication_year": "2019",
            }
        ids = {
            "pmid": self.choice(IDS),
            "pmc": self.choice(IDS[:4]),
            "doi": self.choice(IDS[:2] + IDS[-2:]),
        }
        return ids | {
            "full_title": self.text(3),
            "publication_year": self.choice(YEARS),
        }

    def author(self) -> dict:
        names = {"sur_name": self.choice(NAMES), "first_name": self.choice(NAMES[:6])}
        return names | {"affiliation": self.choice(AFFILIATIONS)}

    def keyword(self) -> dict:
        return {
            "keyword": self.choice([None, "", *WORDS]),
            "tag": self.choice([None, "", "NN", "NN", "NNP"]),
        }

    def record(self, record_id: int) -> tuple:
        def make_author_entry():
            names = [
                self.choice(NAMES),
                *(self.some(lambda: self.choice(NAMES[:6]), 2) or []),
            ]
            complete_entry = [*names, self.choice([None, "a", "b"])]
            return self.choice([None, [], ["a"], *[complete_entry] * 12])

        def make_affiliation_entry():
            return self.choice(
                [
                    None,
                    [],
                    ["a"],
                    *[[self.choice([None, "a", "b"]), self.choice(AFFILIATIONS)]] * 9,
                ]
            )

        text_fields = [*self.fields().values(), self.text(9)]
        return (
            record_id,
            *text_fields,
            self.some(make_author_entry, 5),
            self.some(make_affiliation_entry, 3),
            None,
            self.moment(),
        )

    def edges(self, source_ids: range, n_edges: int) -> list[tuple]:
        """Generate skewed edges with some duplicate rows. About a third share one source; the rest favour low ids."""
        rows = [
            (
                edge_id,
                (
                    3
                    if self.random() < 1 / 3
                    else min(self.choice(source_ids[1:]), self.choice(source_ids[1:]))
                ),
                7 if self.random() < 0.1 else self.choice(ARTICLE_IDS[2:]),
                self.choice(WEIGHTS),
                self.moment(),
            )
            for edge_id in range(-4, n_edges)
        ]
        return rows + self.sample(rows, n_edges // 10)

    def request(self, request_id: int) -> dict:
        kind = self.choice(
            [
                "keyword",
                "author",
                "article",
                "title_text",
                "author_text",
                "keyword_text",
                "other",
            ]
        )
        search_texts = [
            self.text(2),
            self.choice(NAMES),
            self.choice(AFFILIATIONS),
            "li lab",
            f" {self.choice(WORDS)[:2]} ",
        ]
        lookup_fields = self.keyword() | self.author() | self.fields()
        return lookup_fields | {
            "request_id": request_id,
            "kind": kind,
            "search_text": self.choice(search_texts),
        }

    def sentence(self) -> list | None:
        def make_token():
            tagged_token = {
                "token": self.choice([None, "", ".", *WORDS]),
                "tag": self.choice([None, "NN", "NN", "VB"]),
            }
            return self.choice([None, *[tagged_token] * 15])

        return self.some(make_token, 8)

    def sparse(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.04}

    def damaged(self, text: str) -> str | None:
        truncated = [None, "", " ", text[:-1], text[: len(text) // 2]]
        malformed = [
            *truncated,
            text + " x",
            text + text,
            text + text[-1],
            "null",
            "WARN retry",
        ]
        return self.choice(malformed) if self.random() < 0.2 else text

    def edge_file(self) -> str | None:
        def make_edge():
            return self.sparse(
                self.author()
                | self.fields()
                | {"priority": self.choice(RAW_WEIGHTS), "extra": [{}]}
            )

        edges = self.some(make_edge, 25) or []
        payload = self.choice(
            [
                make_edge(),
                [*edges, None],
                [*edges, 1],
                [edges],
                *[edges + edges[:3]] * 16,
            ]
        )
        return self.damaged(
            json.dumps(
                payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
            )
        )

    def line(self) -> str | None:
        def make_vertex_id(label):
            prefix = self.choice(["article", "author", "keyword", *[label] * 12])
            return self.choice([None, 7, *[f"{prefix}-{self.randrange(14)}"] * 25])

        def make_adjacency_lists(endpoint_key: str, endpoint_labels: dict):
            def make_edge(endpoint_label):
                weights = self.sparse(
                    {
                        "priority": self.choice(RAW_WEIGHTS),
                        "count": self.choice(RAW_WEIGHTS),
                    }
                )
                fields = {
                    "id": f"e{self.randrange(99)}",
                    endpoint_key: make_vertex_id(endpoint_label),
                    "properties": weights,
                }
                return self.choice([None, *[self.sparse(fields)] * 20])

            edges_by_label = {
                edge_label: self.some(partial(make_edge, endpoint_label), 3)
                for edge_label, endpoint_label in endpoint_labels.items()
                if self.random() < 0.6
            }
            return self.choice([None, *[edges_by_label] * 9])

        def make_property(value):
            return self.sparse({"id": self.choice([None, *range(9)]), "value": value})

        label = self.choice(LABELS)
        properties = self.sparse(
            self.fields()
            | self.author()
            | self.keyword()
            | {self.choice(["affiliations", "Tag"]): 5}
        )
        vertex = {
            "id": make_vertex_id(label),
            "label": label,
            "inE": make_adjacency_lists(
                "outV", {"wrote": "author", "present_in": "keyword", "cites": "article"}
            ),
            "outE": make_adjacency_lists(
                "inV", dict.fromkeys(["wrote", "present_in", "Wrote"], "article")
            ),
            "properties": {
                name: self.some(partial(make_property, value), 3)
                for name, value in properties.items()
            },
        }
        return self.damaged(
            json.dumps(self.choice([[vertex], *[self.sparse(vertex)] * 30]))
        )

    def article_file(self, file_id: int) -> tuple:
        def make_element(name: str, text: str | None, attributes: str = "") -> str:
            return (
                "" if text is None else f"<{name} {attributes}>{escape(text)}</{name}>"
            )

        def make_contributor():
            given_names = "".join(
                self.some(
                    lambda: make_element("given-names", self.choice(NAMES[:6])), 2
                )
                or []
            )
            footnote = '<xref ref-type="fn" rid="a"/>'
            xrefs = self.choice(
                [
                    "",
                    '<xref ref-type="aff" rid="a"/>',
                    f'{footnote}<xref ref-type="aff" rid="b"/>',
                ]
            )
            role = self.choice(["author", "author", "author", "editor"])
            surname = make_element("surname", self.choice(NAMES))
            return f'<contrib contrib-type="{role}"><name>{surname}{given_names}</name>{xrefs}</contrib>'

        fields = self.fields()
        meta = [
            *[
                make_element("article-id", fields[name], f'pub-id-type="{name}"')
                for name in ("doi", "pmc", "pmid")
            ],
            f"<title-group>{make_element('article-title', fields['full_title'])}</title-group>",
            f"<contrib-group>{''.join(self.some(make_contributor, 4) or [])}</contrib-group>",
            *[
                make_element("aff", self.choice(AFFILIATIONS), f'id="{key}"')
                for key in "aab"
            ],
            f"<pub-date/><pub-date>{make_element('year', fields['publication_year'])}</pub-date>",
            f"<abstract>{make_element('title', self.text(1))}{make_element('p', self.text(5))}x<sup>2</sup></abstract>",
        ]
        front_matter = "".join(meta[: self.choice([3, 99, 99])])
        xml = self.damaged(
            f"<article><front><article-meta>{front_matter}</article-meta></front></article>"
        )
        content = (
            None
            if xml is None
            else xml.encode(self.choice(["utf-16", "utf-8-sig", *["utf-8"] * 20]))
        )
        paths = [
            "a.nxml",
            "w/j/a.nxml",
            f"w/é j/{file_id}.nxml",
            "_w/../.b.nxml",
            "w/a.NXML",
            "w/a.nxml.bak",
        ]
        return file_id, self.choice(paths), content, self.moment()
