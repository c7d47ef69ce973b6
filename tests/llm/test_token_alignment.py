from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from quaylake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoders():
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def spans(ids, spell):
    at = 0
    for i in ids:
        yield i, at, at + len(spell(i))
        at += len(spell(i))


def by_hand(texts, encoders):
    """Every token compared with every other one of its text."""
    first, second = encoders
    letters = token_alignment.byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for text in texts:
        a = list(spans(first.encode(" " + text, add_special_tokens=False).ids, spell_a)) if text else []
        b = list(spans(second.encode(text), spell_b)) if text else []
        if not text or any(b"".join(spell(i) for i, _, _ in side) != (" " + text).encode() for side, spell in ((a, spell_a), (b, spell_b))):
            found.append((0, 0, 0, None, []))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {f for *_, f in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
            start = end
        found.append((len(a), len(b), len(groups), ";".join(groups), links))
        held.update(set(links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(a, b, g, len(links), text, sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
            for a, b, g, text, links in found]


def made_up_texts():
    rnd = random.Random(6)
    yield from (None, "", " ", "  two  spaces \n\n\tand tabs ", "<|endoftext|> <s> </s> <unk> it's", "a▁b", "漢字 naïve é \U0001f600‍", "\x00\x01 x",
                "same words here", "same words here", "1234567890 " * 40)
    words = ["the", "Running", "unbelievably", "Straße", "données,", "x=1;", "\n", "  ", "über", "東京", "42nd"]
    for _ in range(60):
        yield " ".join(rnd.choices(words, k=rnd.randint(1, 40)))


@pytest.mark.parametrize("piece", [1 << 22, 50])
def test_matches_comparing_all_tokens(spark, encoders, monkeypatch, piece):
    monkeypatch.setattr(token_alignment, "PIECE", piece)
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    rows = token_alignment.align_tokens(docs, *FILES).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows}
    assert found == dict(enumerate(by_hand(texts, encoders)))


def test_long_texts_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (2, "one two"), (2, "one two"), (3, "word " * 200_000), (4, "a" * 100_000)], "doc_id long, text string")
    rows = token_alignment.align_tokens(docs, *FILES).collect()
    short = [r for r in rows if r.n_a == 2]
    assert len(rows) == 5 and [r.doc_id for r in short].count(2) == 2 and {r.count_sum for r in short} == {2 * 3}
    assert max(r.n_a for r in rows) >= 200_000
    assert token_alignment.align_tokens(docs.limit(0), *FILES).count() == 0
