import random
import re
from collections import defaultdict

import pytest

from mallscope.llm.decontamination import flag_contamination, find_unmatchable_items
from mallscope.llm.templates import NUMBER_WORDS, UNIT_WORDS
from mallscope.operators import joins
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text
from tests.support import make_df, values

BENCHMARK_SCHEMA = "item_id long, text string"
# All questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour at the market and gives {3} {4} of it to {1}. "
    "How much of the flour does {0} still have after meeting {1}?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg")
SHORT_ITEM = "What is 17 divided by 4?"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, generate_text(1, 40)),
    (3, SHORT_ITEM),
    (4, "the market"),
    (5, None),
    (None, generate_text(2, 20)),
]

CASES = {
    "word for word": (ITEM, [1], False),
    "in capitals": (generate_text(1, 40).upper(), [2], False),
    "in small letters with other punctuation": (
        ITEM.lower().replace(" ", ",\n"),
        [1],
        False,
    ),
    "with other slot values": (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Raj", "1,250.5", "twenty-five", "pounds"
        ),
        [1],
        True,
    ),
    "with numbers that became equal": (
        QUESTION_TEMPLATE.format("Li", "Bo", 3, 3, "g"),
        [1],
        True,
    ),
    "with a word put in": (ITEM.replace("How much", "How very much"), [1], False),
    "with another capitalised opening": (
        ITEM.replace("How much", "So how much"),
        [1],
        True,
    ),
    "a name that changes halfway": (
        QUESTION_TEMPLATE.format("Eve", "Bo", 9, 4, "g").replace("Eve", "Max", 1),
        [],
        False,
    ),
    "two people become one": (
        QUESTION_TEMPLATE.format("Sam", "Sam", 8, 2, "lbs"),
        [],
        False,
    ),
    "thirteen words": (" ".join(generate_text(1, 40).split()[5:18]), [2], False),
    "twelve words": (" ".join(generate_text(1, 40).split()[5:17]), [], False),
    "a short item": ("What is 90 divided by 6?", [3], True),
    "an item too short to tell": ("the market", [], False),
    "two items": (f"{ITEM} {generate_text(1, 40)}", [1, 2], False),
}


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_detects_contamination_by_template_and_slot_values(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    texts = [
        f"{generate_text(10, 30)} {text} {generate_text(11, 30)}"
        for text, *_ in CASES.values()
    ]
    rows = collect_sorted(
        flag_contamination(
            make_documents_df(spark, texts), make_df(spark, BENCHMARK_SCHEMA, ITEMS)
        )
    )
    actual = {
        case: (row.item_ids, row.reparameterised) for case, row in zip(CASES, rows)
    }
    assert actual == {case: expected[1:] for case, expected in CASES.items()}
    assert all(
        row.contaminated == bool(row.item_ids) and row.n_items == len(row.item_ids)
        for row in rows
    )


def test_searches_full_text_without_matching_across_documents(spark):
    words = generate_text(2, 20).split()
    texts = [
        f"{generate_text(3, 80_000)} {generate_text(2, 20)}",
        " ".join(words[:10]),
        " ".join(words[10:]),
        None,
        "",
    ]
    result_df = flag_contamination(
        make_documents_df(spark, texts).orderBy("doc_id").coalesce(1),
        make_df(spark, BENCHMARK_SCHEMA, ITEMS),
    )
    assert values(
        result_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_ids",
        "matched_tokens",
    ) == [(0, 1, [], 20)]


def test_empty_benchmark_flags_no_documents(spark):
    assert values(
        flag_contamination(
            make_documents_df(spark, [ITEM]), make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "contaminated",
    ) == [False]


def test_reports_items_too_short_to_match(spark, caplog):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, ITEMS)
    flag_contamination(make_documents_df(spark, [ITEM]), benchmark_df)
    assert "2 benchmark items" in caplog.text and values(
        find_unmatchable_items(benchmark_df), "item_id"
    ) == [4, 5]


TEMPLATES = [
    "{a} has {x} apples and {y} pears in a basket and gives half of them to {b}. How many does {a} keep in the end?",
    "A train waits {x} {u} at the first station and {y} {v} at the second. How long does it wait in all on that day?",
    "When {a} and {b} share a rope of {x} {u}, {a} takes {y} {v} of it. What part of the rope is left for {b} to use?",
    "If {a} saves {x} {u} each time and {b} saves {y} {v}, how much have both of them saved after {z} such times?",
]
NAMES = [
    "Ann",
    "Bob",
    "Mary Lee",
    "John Lee",
    "Lee John",
    "Jean-Luc",
    "Zoë",
    "Mary Ann Smith",
]
NUMBERS = ["1", "3", "3", "12", "2.5", "1,200", "seven", "twenty-five", "one hundred"]
UNITS = [
    ("hour", "hours"),
    ("foot", "feet"),
    ("inch", "inches"),
    ("kg", "kg"),
    ("dollar", "dollars"),
]


def fill_template(template, rng):
    (a, b), (x, y, z), unit = (
        rng.sample(NAMES, 2),
        rng.choices(NUMBERS, k=3),
        rng.choice(UNITS),
    )
    return template.format(a=a, b=b, x=x, y=y, z=z, u=unit[x != "1"], v=unit[y != "1"])


def reference_tokenize(text):
    """Return the word tokens and template tokens of a text, each as (match key, value) pairs."""
    words, template, prev_end = [], [], -2
    for match in re.finditer(r"\d+(?:[.,]\d+)*|[^\W\d_]+", text):
        word = match[0].lower()
        prev_kind = template[-1][0] if template else None
        singular = {"feet": "foot", "inches": "inch"}.get(word, word.removesuffix("s"))
        if word[0].isdigit() or word in NUMBER_WORDS.split():
            kind = "<number>"
        elif prev_kind == "<number>" and singular in UNIT_WORDS.split():
            kind = "<unit>"
        else:
            kind = (
                "<name>"
                if match[0][0].isupper() and not match[0][-1].isupper()
                else word
            )
        if (
            kind == prev_kind
            and kind in ("<number>", "<name>")
            and text[prev_end : match.start()] in (" ", "-")
        ):
            template.append((kind, f"{template.pop()[1]} {word}"))
        else:
            template.append((kind, singular if kind == "<unit>" else word))
        words = [*words, (word, word)]
        prev_end = match.end()
    return words, template


def contains_benchmark_item(text, item):
    for item_tokens, doc_tokens in zip(
        reference_tokenize(item), reference_tokenize(text)
    ):
        covered = set()
        for offset in range(-len(item_tokens), len(doc_tokens)):
            aligned = set()
            for start in range(
                max(-offset, 0), min(len(item_tokens), len(doc_tokens) - offset) - 7
            ):
                window = range(start, start + 8)
                if all(
                    item_tokens[pos][0] == doc_tokens[pos + offset][0] for pos in window
                ):
                    aligned.update(
                        window
                        if sum("<" not in item_tokens[pos][0] for pos in window) >= 3
                        else ()
                    )
            substitutions = defaultdict(set)
            for pos in aligned:
                if item_tokens[pos][0] in ("<name>", "<unit>"):
                    substitutions[item_tokens[pos]].add(doc_tokens[pos + offset])
            names = [
                min(targets)
                for (kind, _), targets in substitutions.items()
                if kind == "<name>"
            ]
            if all(len(targets) == 1 for targets in substitutions.values()) and len(
                set(names)
            ) == len(names):
                covered |= aligned
        if len(covered) >= min(len(item_tokens), 13):
            return True
    return False


def test_detects_all_generated_variants_and_matches_reference_on_corrupted_variants(
    spark,
):
    rng = random.Random(7)
    items = [fill_template(template, rng) for template in TEMPLATES]
    items[:2] = (
        TEMPLATES[0].format(a="Ann", b="Bob", x=3, y=3),
        TEMPLATES[1].format(x=1, u="hour", y=2, v="hours"),
    )
    variants = [fill_template(TEMPLATES[i % 4], rng) for i in range(400)]
    shuffled = [
        " ".join(rng.sample(variant.split(), len(variant.split())))
        for variant in variants
    ]
    corrupted = []
    for words in map(str.split, variants[:200]):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "other", "Ann", "Bob", "3 cups"]
        )
        corrupted.append(" ".join(words))

    texts = [
        f"{generate_text(1, 10)}. {text} {generate_text(2, 10)}"
        for text in variants + shuffled + corrupted
    ]
    rows = collect_sorted(
        flag_contamination(
            make_documents_df(spark, texts),
            make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
        )
    )
    actual = [row.item_ids for row in rows]
    assert actual[:800] == [[i % 4] for i in range(400)] + [[]] * 400
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if contains_benchmark_item(text, item)
        ]
        for text in texts[800:]
    ]
    assert actual[800:] == expected and [] in expected
