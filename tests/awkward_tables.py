"""A small knowledge base of edge cases. All data is synthetic, including the corrupted text."""

from datetime import date, timedelta

from linkrank.queries import settings
from tests.support import BASE_TIME

LINK, TYPE, TITLE, REDIRECT = (
    f"<{iri}>"
    for iri in (settings.LINKS_TO, settings.TYPE, settings.TITLE, settings.REDIRECTS_TO)
)
A, B, C, D = (f"<{settings.PAGE_BASE}{name}>" for name in "ABCD")
IRI_VARIANTS = [
    "<é>",
    "<e\u0301>",
    "<%C3%A9>",
    "<%c3%a9#x>",
    "<HTTP://KB.EXAMPLE/page/é>",
]
IRI_VARIANTS += ["<%E9>", "<%E9#>", "<%2541>", "<A>"]
INVALID_TERMS = [
    "",
    " ",
    "bare",
    "<open",
    '"open',
    '"',
    "_:",
    "_:a.",
    '"x"@',
    '"x"junk',
    '"x"^^<a"b>',
    "<a>\n",
]
LITERALS = [
    '""',
    '"a"b"',
    '"tab\t\\n\n\r😀"@en-GB',
    '"4"^^<a b>',
    '"4"^^<>',
    '"x"@en"',
    '"<a>"',
]
REDIRECTS = [(1, 2), (1, 3), (2, 4), (5, 5), (6, 7), (7, 6), (8, 6)]

TABLES = {
    "triples": [
        *[(A, LINK, B)] * 5,
        *(
            (A, LINK, target)
            for target in [
                A,
                C,
                "_:b.1",
                "<a>b {\\}>",
                *IRI_VARIANTS,
                *INVALID_TERMS,
                *LITERALS,
            ]
        ),
        *((source, LINK, C) for source in [B, D, "_:b.1", '"literal"', ""]),
        *((source, LINK, "bare") for source in [B, D]),
        *((node, TYPE, "<Thing>") for node in (A, A, B, C, D)),
        (A, TYPE, "<Place>"),
        *(
            (A, TITLE, title)
            for title in ['"a"@en', '"a!"@en', '"0"@EN', '"0"@en-GB', '"@en', None]
        ),
        (B, TITLE, '""@en'),
        (C, TITLE, A),
        *((f"<r{src}>", REDIRECT, f"<r{dst}>") for src, dst in REDIRECTS),
        (None, None, None),
        (None, None, None),
        (None, LINK, A),
        (A, "", A),
        (A, "_:p", B),
        (A, LINK.upper(), D),
    ],
    "nt_lines": [
        (file_name, line_number, text)
        for file_name, lines in {
            "a b+%41.nt": [
                f"{A} {LINK} {B} .",
                f"{A}{LINK}{B}.#c\r",
                f"\t_:b.1\t{LINK}\t_:x.\r",
                "\r",
                "  # note",
                "",
            ],
            "_hidden.nt": [
                rf'{B} {TITLE} "\u00e9\\n\"" .',
                rf'{B} {TITLE} "\uD83D\uDE00" .',
                f"{C} {LINK} {A}",
                ".",
            ],
            "marks.nt": [
                f"\ufeff{A} {LINK} {D} .",
                f"{D} {LINK} {A} .",
                "\ufeff# note",
                f"\ufeff{A} {LINK} {C} .",
            ],
            "comments.nt": ["# nothing else"],
        }.items()
        for line_number, text in enumerate(lines, start=1)
    ],
    "triple_changes": [
        (
            change_id,
            op,
            *triple,
            BASE_TIME + timedelta(seconds=offset_seconds),
            BASE_TIME + timedelta(hours=change_id),
        )
        for change_id, op, triple, offset_seconds in [
            (1, "delete", (A, LINK, B), 5),
            (2, "add", (A, LINK, B), 4),
            (3, "delete", (D, LINK, A), 0),
            (4, "add", (D, LINK, A), 0),
            (4, "add", (D, LINK, A), 0),
            (5, "add", (A, LINK, C), 0),
            (6, "ADD", (D, LINK, B), 0),
            (7, None, (B, LINK, C), 0),
            (8, "add", (D, LINK, None), 0),
        ]
    ],
    "rank_history": [
        *(
            (node, date(2024, 1, 1), score)
            for node, score in [(A, 1.0), (B, 2.0), (C, 2.0), (D, 0.15)]
        ),
        (A, date(2024, 1, 15), None),
        *(
            (node, date(2024, 2, 1), score)
            for node, score in [(A, 3.0), (A, 3.0), (B, 0.155), (C, None)]
        ),
        *(
            (node, date(2024, 3, 1), 0.15)
            for node in [B, B, C, D, "_:b.1", '"literal"', '"a"b"@en', "bare"]
        ),
        *(
            (f"<n{score}>", date(2024, 3, 1), score)
            for score in [1e-4, 0.001, 2.0, 9999999.0, 1e7, 1.25e7, 2.0**-44]
        ),
        (A, date(2024, 3, 1), 2e23),
        ("", date(2024, 3, 1), None),
    ],
    "vertices": [(2**63 - 1, A), (-(2**63), "<gone>")],
    "page_labels": [(A, False, False), (B, None, True)],
    "predicates": [
        (LINK, "iri", False, 1.0),
        (TITLE, "literal", True, None),
        (REDIRECT, None, True, float("nan")),
    ],
    "topic_anchors": [("t", A, 1.0), ("t", B, float("inf"))],
    "triple_patterns": [
        (1, None, None, None),
        (2, A, LINK, B),
        (3, A, LINK, B),
        (4, None, "", None),
        (5, None, None, ""),
    ],
    "run_configs": [],
}
