"""Operators on documents, held against brute force, round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import decontaminate, neardup, packing, private, quality, repeats, sharding
from tallyhouse.llm.frames import table
from tallyhouse.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, removed string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randint(2, 9))) for _ in range(words)]


def frame(spark, texts):
    """Documents with further columns whose names clash with those of results."""
    rows = [(i, t, None, None, len(t) if t else None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "é😀 " * 30_000)]


@pytest.fixture(scope="module")
def near_texts():
    base, rng, texts = prose(1, 120), random.Random(2), []
    for i in range(40):
        words = list(base)
        for _ in range(i // 3):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append((i, " ".join(words)))
    texts += [(100 + i, " ".join(prose(i + 10, 60))) for i in range(20)]
    return [*texts, (200, texts[5][1].upper()), (201, texts[45][1]), *ODD_TEXTS]


def likeness_groups(texts):
    sets = {}
    for i, t in texts:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, near_texts):
    found = neardup.near_duplicates(frame(spark, near_texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == likeness_groups(near_texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_copied_and_edited_benchmark_items_are_found(spark):
    items = [" ".join(prose(i, 40)) for i in range(300, 305)]
    edited = items[1].split()
    edited[5:7], edited[20] = ["other"], "changed"
    texts = [
        (1, " ".join([*prose(50, 80), items[0], *prose(51, 80)])),
        (2, " ".join([*prose(52, 80), *edited, *prose(53, 80)])),
        (3, " ".join(prose(54, 200))),
        *ODD_TEXTS,
    ]
    rows = [(i, t, 0) for i, t in enumerate(items)] + [(0, items[0], 0), (8, None, 0), (9, "too short", 0), (None, "x", 0)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, doc_id int")
    found = decontaminate.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1)}
    assert max(r["score"] for r in found) == 1.0
    assert (found[0]["first_word"], found[0]["end_word"]) == (80, 120) or found[0]["doc_id"] == 2
    none = decontaminate.benchmark_matches(frame(spark, texts), benchmark.limit(0))
    assert none.count() == 0


def test_heavily_edited_benchmark_items_are_found(spark):
    """Each copy has changed words at even distances, and scores above the threshold."""
    items = [(i, " ".join(prose(i, 40))) for i in range(400, 420)]
    texts = []
    for i, item in items:
        words = item.split()
        step = 4 + i % 5
        words[i % step :: step] = [f"new{n}" for n in range(len(words[i % step :: step]))]
        texts.append((i, " ".join([*prose(i + 50, 60), *words, *prose(i + 90, 60)])))
    stretched = items[0][1].split()
    stretched[15:15] = prose(7, 18)
    texts.append((500, " ".join(stretched)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i, _ in items} | {(500, 400)}


def test_repeated_passages_keep_their_first_copy(spark):
    passage = ". ".join(" ".join(prose(i, 12)) for i in range(70, 75)) + "."
    own = [" ".join(prose(i, 40)) + "." for i in range(80, 84)]
    texts = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage.upper()}\n{own[3]}"), *ODD_TEXTS]
    found = {r["doc_id"]: r for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert found[2]["text"] == f"{own[2]}\n{own[3]}"
    (span,) = found[2]["removed"]
    assert texts[1][1][span["start"] : span["end"]].strip() == passage.upper()
    assert found[1]["text"] == texts[0][1] and found[900]["text"] is None and len(found) == len(texts)


def test_repeats_are_cut_to_the_word(spark):
    """Copies that start and end inside sentences, a short line, and words that repeat themselves."""
    long = prose(600, 90)
    long[20] += "."
    long[70] += "."
    part = " ".join(long[3:61])
    own = [" ".join(prose(i, 12)) for i in range(610, 616)]
    texts = [
        (1, f"{own[0]} {' '.join(long)}\nAll rights reserved.\n}}\n{own[1]}"),
        (2, f"{own[2]} {part} {own[3]}\nall  rights reserved.\n}}\n{own[4]}"),
        (3, f"{own[5]} {' '.join(long[10:39])} end"),
        (4, "so " * 100),
        *ODD_TEXTS[:4],
    ]
    found = {r["doc_id"]: r["text"] for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert found[1] == texts[0][1] and found[3] == texts[2][1]
    assert found[2] == f"{own[2]} {own[3]}\n}}\n{own[4]}"
    assert found[4] == "so "


def plain_repeats(texts, least):
    """Code points that the rules cut, word by word: runs of ``least`` words and shorter lines that stand earlier."""
    seen, cut = set(), {i: set() for i, _ in texts}
    for i, text in sorted(texts):
        words = [(m.group().lower(), m.start()) for m in re.finditer(r"\S+", text)]
        places = [at for _, at in words] + [len(text)]
        runs = [(tuple(w for w, _ in words[j : j + least]), j, j + least) for j in range(len(words) - least + 1)]
        line = [text.count("\n", 0, at) for _, at in words]
        for number in set(line):
            at = [j for j, n in enumerate(line) if n == number]
            named = any(map(str.isalnum, "".join(words[j][0] for j in at)))
            if len(at) < least and named:
                runs.append((("line", *(words[j][0] for j in at)), at[0], at[-1] + 1))
        for run, first, end in sorted(runs, key=lambda r: r[1]):
            if run in seen:
                cut[i] |= set(range(places[first], places[end]))
            seen.add(run)
    return cut


def test_repeats_equal_brute_force(spark):
    rng, texts = random.Random(12), []
    parts = [prose(700 + i, rng.choice([2, 9, 20, 45])) for i in range(25)]
    for i in range(60):
        chosen = [p[rng.randrange(3) :] for p in rng.choices(parts, k=rng.randrange(1, 6))]
        texts.append((i, "".join(" ".join(p) + rng.choice([" ", "\n", ". "]) for p in chosen)))
    texts += [(100 + i, t) for i, t in texts[:20]] + [(130, " \n"), (131, " \n"), (132, "} }"), (133, "} }")]
    found = {r["doc_id"]: r["removed"] or [] for r in repeats.without_repeats(frame(spark, texts), 12).collect()}
    assert {i: {at for s in spans for at in range(s["start"], s["end"])} for i, spans in found.items()} == plain_repeats(texts, 12)
    assert repeats.without_repeats(frame(spark, texts).limit(0)).count() == 0


#: Invented; the card and account numbers are the usual examples.
PRIVATE = "mail a.b@c.de, or call +49 (30) 123456-7; card 4111 1111 1111 1111, not 4111 1111 1111 1112; " \
          "host 10.0.0.1, not 10.0.0.256; account GB82 WEST 1234 5698 7654 32."


def test_personal_data_is_placed_confirmed_and_hidden(spark):
    far = "é😀\n" * 5001
    docs = frame(spark, [(1, "é😀 " + PRIVATE), *ODD_TEXTS, (905, "a" * 200_000), (906, "1 " * 50_000), (907, far + PRIVATE)])
    found = {r["doc_id"]: r["spans"] for r in private.personal_data(docs).collect()}
    text = "é😀 " + PRIVATE
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123456-7"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert [(s["start"] - len(far) + 3, s["score"]) for s in found[907]] == [(s["start"], s["score"]) for s in found[1]]
    assert all(not spans for i, spans in found.items() if i not in (1, 907))
    hidden = {r["doc_id"]: r["text"] for r in private.redact(docs).collect()}
    assert re.sub("[^0-9]", "", hidden[1]) == "4111111111111112" + "1000256"
    assert hidden[900] is None and hidden[901] == ""


def test_many_numbers_take_seconds(spark):
    numbers = [str(4111111111111111 + i) for i in range(100_000)]
    docs = frame(spark, [(1, ", ".join(numbers))])
    started = time.monotonic()
    (spans,) = private.personal_data(docs).first()[1:]
    cards = [s for s in spans if s["kind"] == "card"]
    assert 9_000 < len(cards) < 11_000 and all(s["start"] % 18 == 0 and s["end"] - s["start"] == 16 for s in cards)
    assert time.monotonic() - started < 30


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_long_white_space_has_the_ids_of_the_vocabulary_file():
    whole, ours = Tokenizer.from_file(vocabulary_path()), encoder(vocabulary_path())
    for text in ("a" + " " * 2_000_000 + "b", "x" + "\n" * 20_000 + " y" + "\t" * 20_000, " " * 20_000 + "<|endoftext|>"):
        assert ours.encode_document(text).tolist() == whole.encode(text, add_special_tokens=False).ids
        assert ours.decode(ours.encode(text)) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_ids_equal_those_of_the_vocabulary_file():
    whole, ours = Tokenizer.from_file(vocabulary_path()), encoder(vocabulary_path())
    special = [t.content for t in whole.get_added_tokens_decoder().values()]
    texts = [t or "" for _, t in ODD_TEXTS] + [" ".join(prose(3, 50)), "it's 12  é😀\n\n x \t"]
    texts += [f"a {s} b{s}{s}\n {s[:-1]} {s.upper()}  {s}" for s in special]
    assert special
    for text in texts:
        ids = ours.encode_document(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == ours.decode(ours.encode(text)) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_packing_keeps_every_token_in_full_sequences(spark):
    texts = [(i, " ".join(prose(i, 5 * (i % 60) + 1))) for i in range(300)] + [(300, " ".join(prose(9, 9000))), *ODD_TEXTS]
    rows = packing.pack_documents(frame(spark, texts), capacity=512).collect()
    tokens = encoder(vocabulary_path())
    for i, text in texts:
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4")
        assert ids[-1] == 0 and tokens.decode(ids[:-1]) == (text or "")
        assert all(r["length"] == 512 for r in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512
    assert len(ends) <= 1.01 * sum(ends.values()) / 512 + 1
    assert packing.pack_documents(frame(spark, []), capacity=512).count() == 0


def test_shards_have_nearly_equal_bytes_despite_copies(spark):
    texts = [(i, " ".join(prose(i, 30 + i % 50))) for i in range(1500)] + [(2000 + i, "same text " * 20) for i in range(700)]
    rows = sharding.shard_documents(frame(spark, [*texts, (900_1, None)]), shards=6).collect()
    assert len(rows) == len(texts) + 1
    size, slots = {}, {}
    for r in rows:
        size[r["shard"]] = size.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(size) == list(range(6)) and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(frame(spark, []), target_bytes=100).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = table(spark, folder, "labels")
    scored = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    rows = scored.collect()
    assert len(rows) > 50 and sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95


def test_quality_without_labels_or_texts(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.score_documents(frame(spark, ODD_TEXTS), none).collect()
    assert {r["score"] for r in rows} == {0.5} and len(rows) == len(ODD_TEXTS)


def test_digest_of_equal_sets():
    a, b = neardup.shingle_set("A b c d e f"), neardup.shingle_set("a  B\nc d e f")
    assert hashlib.sha256(a.tobytes()).digest() == hashlib.sha256(b.tobytes()).digest() and len(a) == 2
