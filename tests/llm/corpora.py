"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from playledger.schemas import INT, LONG, TEXT, build_schema
from tests.support import make_arrow_table, make_df

TEXTS = build_schema(doc_id=LONG, text=TEXT)
SCHEMAS = {
    "documents": build_schema(TEXTS, lang=TEXT, source=TEXT, n_chars=LONG),
    "labels": build_schema(doc_id=LONG, quality=INT, toxic=INT),
    "benchmark": build_schema(item_id=LONG, text=TEXT),
    "pages": build_schema(page_id=LONG, url=TEXT, html=TEXT),
}

SYLLABLES = {
    "ka": "ka ki ku na no mi ra to shi".split(),
    "lo": "lo le el ar es ón que del ci".split(),
    "ти": "ти ко на ст во ре жи ль ую".split(),
}
INSULTS = ["blorgface", "Zwibblehead", "GRUMPWAD"]

# A benchmark question, and an answer shorter than one n-gram window.
QUESTION = (
    "Which of the seven moons of Velmora rises first, and in which season does it set?"
)
ANSWER = "Pale Orrin"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "12345 !!! ...",
    "no\u00a0break\u2028or\x85other\x1cspace\x00here",
    "İstanbul ǅ ß É é e\u0301 😀😀 𝔘𝔫𝔦 中文 ١٢٣",
    "it's 'S don't''t '<|endoftext|>'ll  <|endoftext|> \n\n x <|endoftext",
    "a" * 5_000,
    "é" * 300,
    "la " * 400,
    "line one\n\nline one\n \n \nline one\r\nline one # * $ % & | < >",
]


def generate_text(rng, num_words, lang="ka"):
    """Generate sentences totalling ``num_words`` words in a synthetic language."""
    syllable_counts = rng.choices([1, 2, 3, 4], [4, 3, 2, 2], k=num_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )


def replace_random_words(rng, text, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def build_edge_case_corpus():
    """Build ``{doc_id: (text, lang)}`` with edge cases, exact/near duplicates and shared passages."""
    rng = random.Random(5)
    entries = [(text, rng.choice([None, "ka"])) for text in 2 * EDGE_CASE_TEXTS]
    for lang in SYLLABLES:
        texts = [
            generate_text(rng, rng.choice([4, 19, 20, 21, 60, 200]), lang)
            for _ in range(25)
        ]
        passage, original = generate_text(rng, 60, lang), generate_text(rng, 150, lang)
        texts += [
            f"{generate_text(rng, 70, lang)}{passage}{generate_text(rng, n, lang)}"
            for n in (0, 9, 70)
        ]
        texts += [
            replace_random_words(rng, original, num_edits)
            for num_edits in (0, 0, 1, 3, 4, 5, 9)
        ]
        texts += [original.upper(), original.replace(" ", " \t")]
        texts += [
            f"{generate_text(rng, 60, lang)}{benchmark_text}"
            for benchmark_text in (QUESTION.upper(), ANSWER)
        ]
        entries += [(text, lang) for text in texts]
    entries.append((generate_text(rng, 120_000) + passage, "ka"))
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(entries) - 2)]
    return dict(zip(rng.sample(ids, len(ids)), entries, strict=True))


def make_document_rows(corpus):
    return [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in corpus.items()
    ]


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def make_texts_df(spark, pairs):
    return make_df(spark, list(pairs), TEXTS)


def read_texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
