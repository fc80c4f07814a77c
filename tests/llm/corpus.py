"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import build
from tests.support.compare import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages, each defined as (stop words, syllables used to generate all other words).
LANGUAGES = {
    "aa": (
        "the of and to in it is".split(),
        "th er on an re he ing tion st ble".split(),
    ),
    "bb": (
        "der die und von zu im".split(),
        "sch ung keit ver ich ü ä ein ge lich".split(),
    ),
    "cc": ("le la de et un que".split(), "eau oi ment é è ou ç elle ai eux".split()),
    "dd": ("и в не на что он".split(), "ст ов ни ра ко ть ль ый пр ое".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "one two three",
    "12345 !!! ...",
    "İstanbul ΟΔΟΣ Straße \u212a e\u0301 ǅ",
    "日本語のテキスト 😀👍🏽 a\u00a0b\u2003c\u0085d\x1ce",
    "nul\0byte \\ back\\\\slash 's 'LL\r\n\r\n  end  ",
    "a" * 5000,
    "same line\n" * 40,
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "_row",
    "_fields",
    "_terms",
    "_candidates",
    "words",
    "value",
    "score",
    "document",
    "draw",
    "a.b",
]


def prose(seed, words=120, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = LANGUAGES[lang]

    def generate_word():
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(3, 4)))
        )
        return word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(generate_word() for _ in range(words)).strip().capitalize()


def documents(spark, texts, lang="aa"):
    return build.table(
        spark,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows(*texts):
    """Build rows covering unusual and very long texts, null IDs and languages, duplicate rows and a reused ID."""
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS, prose("long", 30_000)])
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (0, prose("other"), None),
        (None, rows[0][1], None),
        (None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_passed_through(result_df, *output_columns):
    passthrough_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in output_columns
    ]
    assert set(collect_rows(result_df.select(passthrough_columns))) == {
        ("mine",) * len(passthrough_columns)
    }
