"""Training-data operators on small rows made up here: against brute force,
exact round trips or held-out accuracy, and with nulls, empty and repeated
rows, clashing column names and empty tables."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotestream.llm import (decontamination, mixing, neighbours, personal_data, pseudo_likelihood, rans, simhash,
                             token_counts, token_files, tokens, toxicity)
from quotestream.llm.text import ALPHANUMERIC, word_hashes
from quotestream.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, doc string, size int"
ODD_TEXTS = [None, "", " \n\t ", "one", "a  b\n\n c", " lead", "trail ", "é è x 😀", "\nab", "a b c\n", "word " * 3000, "x" * 5000]


def words(n: int, seed: int, size: int = 300) -> str:
    """A text of invented words."""
    choose = random.Random(seed)
    return " ".join(f"w{choose.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else "b", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "a", "y", 2)], SCHEMA)


def test_word_hashes_match_a_regular_expression():
    texts = [words(50, 1), *ODD_TEXTS, "It's é-à 12.5"]
    hashes, firsts = word_hashes(pa.array(texts), ALPHANUMERIC)
    seen = {}
    for text, a, b in zip(texts, firsts, firsts[1:]):
        found = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
        assert len(found) == b - a
        assert all(seen.setdefault(w, h) == h for w, h in zip(found, hashes[a:b]))
    assert len({*seen.values()}) == len(seen)


def test_pieces_encode_like_whole_texts():
    encode = encoder(tokenizer_file())
    texts = [*ODD_TEXTS, words(100, 2), "a\n\nb c\n d e\n", "don't  stop 12 3,4 . ."]
    for at, ids, ends in encode.encode(texts):
        for text, a, b in zip(texts[at:], ends, ends[1:]):
            assert ids[a:b].tolist() == encode._tokenizer.encode(text or "", add_special_tokens=False).ids


def test_forgotten_pieces_are_encoded_once_for_many_texts(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 0)
    encode, encoded = tokens.PieceEncoder(tokenizer_file()), []
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda new: (encoded.extend(new), learn(new)))
    texts = ["start " + " ".join(f"w{i}" for i in range(200)) * 1000] * 4
    sizes = [np.diff(ends).tolist() for _, _, ends in encode.encode(texts)]
    assert len({n for x in sizes for n in x}) == 1 and len(encoded) == len(set(encoded))


@pytest.mark.parametrize("n", [1, 5, 1024, 1025, 300_000])
def test_coded_ids_decode_from_any_checkpoint(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 50_000).astype(np.uint32)
    table = rans.FrequencyTable.unpack(rans.FrequencyTable.of(ids).pack())
    block = rans.encode(ids, table)
    assert (rans.Decoder(table).checked(block) == ids).all()
    last = len(block["places"]) - 1
    assert (rans.Decoder(table).decode(block, last) == ids[last * rans.CHECKPOINT_STEPS * rans.LANES:]).all()
    with pytest.raises(ValueError):
        rans.Decoder(table).checked(block | {"crc32": block["crc32"] ^ 1})


def test_token_files_round_trip(spark, odd, tmp_path):
    token_files.write_token_files(odd.where("doc_id IS NOT NULL"), str(tmp_path / "t"), tokenizer_file())
    got = token_files.read_token_files(spark, str(tmp_path / "t"), with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted([*range(len(ODD_TEXTS)), 3])
    start, plain = 0, encoder(tokenizer_file())._tokenizer
    for r in got:
        ids = plain.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_components_match_brute_force(spark):
    base = [words(60, s, 80) for s in range(30)]
    texts = base + [t.replace(" ", "  ", 5).upper() for t in base[:10]] + [t + " end" for t in base] + ["", None, " "]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    bits = np.array([int(r.fingerprint, 16) for r in sorted(got)], np.uint64)
    component = np.arange(len(bits))
    for _ in bits:  # smallest reachable id
        near = np.bitwise_count(bits[:, None] ^ bits) <= 3
        component = np.where(near, component, len(bits)).min(axis=1)
    assert [r.component_id for r in sorted(got)] == component.tolist()


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_balls_of_linked_fingerprints_meet(distance):
    choose = random.Random(distance)
    for _ in range(50):
        a = choose.getrandbits(64)
        b = a ^ sum(1 << i for i in choose.sample(range(64), distance))
        ball = simhash.ball(distance)
        assert {(k, a & k ^ f) for k, f in ball} & {(k, b & k ^ f) for k, f in ball}


def test_one_document_of_each_group_stays(spark, odd):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and ids.count(3) == 1 and 0 in ids and 1 not in ids and 2 not in ids


def test_edited_items_are_found_and_others_not(spark):
    items = [(i, words(40, 1000 + i)) for i in range(20)]
    edited = lambda t: " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(t.split()) if i % 13 != 6)
    docs = [(i, f"{words(50, i)} {edited(t)} {words(50, i + 50)}") for i, t in items] + [(100 + i, words(200, i + 99)) for i in range(20)]
    found = decontamination.leaks(spark.createDataFrame([*docs, (200, None)], "doc_id long, text string"),
                                  spark.createDataFrame([*items, (99, None), (98, "")], "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_an_edited_copy_is_found_beside_exact_ones(spark):
    item = words(38, 2000)
    edited = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    docs = [(i, f"{words(50, i)} {t} {words(50, i + 50)}") for i, t in enumerate([item, edited, item])]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({0: 1, 1: (32 - 6 / 2) / 38, 2: 1})


def test_mix_meets_targets_and_keeps_columns(spark, odd):
    docs = spark.createDataFrame([(i, words(1 + i % 40, i), "en", "abc"[(i % 7) // 3], "x", 1) for i in range(600)], SCHEMA)
    plan = mixing.training_plan(docs).select("doc.source", "size", "source_size", "target", "taken", "positions").collect()
    for source in "abc":
        mine = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40 and mine[0].target <= 2 * mine[0].source_size
    assert sum(r.taken for r in plan) == pytest.approx(1.5 * sum(r.size for r in plan), abs=120)
    assert all(0 <= t <= 1 for r in plan for t in r.positions)
    assert mixing.mix_documents(odd).columns == odd.columns


def test_piecewise_schedules_are_inverted(spark):
    for i, schedule in enumerate(mixing.SCHEDULES):
        at = spark.range(11).select((F.col("id") / 10).alias("u")).select("u", mixing._due(F.col("u"), F.lit(i), mixing.SCHEDULES).alias("t")).collect()
        times = np.linspace(0, 1, 100_001)
        demand = np.cumsum(np.interp(times, *zip(*schedule)))
        assert all(np.interp(r.t, times, demand / demand[-1]) == pytest.approx(r.u, abs=1e-4) for r in at)


def test_toxicity_on_held_out_texts():
    """Invented insults, some only known by how they begin."""
    choose = random.Random(5)
    def text(i, toxic):
        out = words(80, i).split()
        for _ in range(3 * toxic):
            out[choose.randrange(80)] = choose.choice(["vilest", "basest", f"zorgh{i % 97}"])
        return " ".join(out)
    labels = np.arange(1600) % 2
    texts = [text(i, y) for i, y in enumerate(labels)]
    model = toxicity.train(pa.array(texts[:1200]), labels[:1200])
    assert ((model.score(pa.array(texts[1200:])) >= 0.5) == labels[1200:]).mean() > 0.9
    assert model.score(pa.array([None, "", "..."])).tolist() == [0, 0, 0]


def test_window_probabilities_and_word_order(spark):
    pattern = "the cat sat on the mat and the dog ran to the door "
    docs = spark.createDataFrame([(i, pattern * 20) for i in range(20)] + [(99, None)], "doc_id long, text string")
    model = pseudo_likelihood.train(docs)
    assert np.exp(model.between).sum(axis=-1) == pytest.approx(1)
    mixed = pattern.split() * 20
    random.Random(1).shuffle(mixed)
    (_, _), (right, wrong) = model.score(pa.array([pattern * 20, " ".join(mixed)]))
    assert right > wrong


def test_neighbours_match_brute_force_with_ties(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (7, vectors[7].tolist())]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:20]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert len(got) == 300


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_routing_finds_neighbours_of_any_length(spark, monkeypatch, spread):
    """Clustered vectors in 16 parts, of equal or clearly different lengths."""
    monkeypatch.setattr(neighbours, "PART_ROWS", 500)
    make = np.random.default_rng(4)
    vectors = make.normal(size=(60, 24))[make.integers(0, 60, 8000)] + 0.6 * make.normal(size=(8000, 24))
    vectors *= np.exp(spread * make.normal(size=(8000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(got[20 * i] & {*b.tolist()}) / 20 for i, b in enumerate(best)]) >= 0.95


def test_personal_data_and_the_words_around_it(spark):
    """All addresses, numbers and names are made up."""
    texts = ["a@b.c_x@d.e 😀 q@w.er.t", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (555) 010-9999 +12", None]
    texts += [f"{w} met Zorblatt via za@b.co near {w}" for w in "alpha bravo delta gamma".split()] + [f"plain words number {i}" for i in range(60)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    found = lambda i: [(s.kind, s.start, s.end) for s in got[i].entities]
    assert found(0) == [("email", 0, 5), ("email", 5, 11), ("email", 14, 22)]
    assert found(1) == [("ip", 0, 7), ("ip", 8, 15)]
    assert found(2) == []  # one match of 32 digits, which fails; nothing inside it is tried
    assert found(3) == [("phone", 0, 17)] and found(4) == []
    assert {s.value for s in got[5].spans} >= {"Zorblatt", "za@b.co"} and not got[20].spans
    safe = personal_data.sanitised(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert all("Zorblatt" not in r.text and "za@b.co" not in r.text for r in safe)


def test_patterns_match_regular_expressions_on_whole_texts(spark):
    """Addresses and numbers put together at random, against Python's own matches."""
    choose = random.Random(8)
    pieces = ["a@b.co", "x.y@z-1.de.fr", "@", ".", "1.2.3.4", "300.1.2.3", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", "12-34", "é", "😀", " ", " ", "w", "7"]
    texts = ["".join(choose.choices(pieces, k=choose.randrange(30))) for _ in range(400)] + [None, "", "1.2.3.4 12-34 " * 2000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    got = personal_data.with_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        expected = sorted((m.start(), i, k, m.end()) for i, (k, p) in enumerate(plain.items()) for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m[0]))
        assert [(s.start, s.rank, s.kind, s.end) for s in r.entities] == expected


def test_a_single_document_gives_its_address_away(spark):
    """The address and the name are made up."""
    plain = "these are plain words that stand in every text " * 4
    texts = [f"Quillfeather wrote: {plain} qf@post.example", *[plain] * 99]
    got = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(spans) > 0").collect()
    assert [(r.doc_id, [s.value for s in r.spans]) for r in got] == [(0, ["Quillfeather", "wrote", "qf@post.example"])]


def test_token_totals_follow_changes_once(spark, tmp_path):
    rollup = token_counts.TokenRollup(spark, str(tmp_path / "totals"))
    change = lambda *rows: spark.createDataFrame([(i, s, "en", "v1", n) for i, s, n in rows], "doc_id long, source string, lang string, tokenizer string, tokens long")
    totals = lambda: {r.source: (r.docs, r.tokens) for r in rollup.totals().collect()}
    assert totals() == {}
    for _ in range(2):  # a batch that is sent again changes nothing
        rollup.apply("one", change((1, "a", 10), (2, "a", 5), (3, None, 7), (3, None, 7)))
        assert totals() == {"a": (2, 15), None: (1, 7)}
    rollup.apply("two", change((1, "b", 12), (3, None, None), (77, "a", None)))
    assert totals() == {"a": (1, 5), "b": (1, 12)}


def test_rows_for_one_document_in_a_batch_have_one_winner(spark, tmp_path):
    rows = [(1, "a", "en", "v", 5), (1, "b", "en", "v", 7), (1, "b", "en", "v", None), (2, "a", "en", "v", None), (3, "a", None, "v", 4), (3, "a", "de", "v", 4)]
    rollup = token_counts.TokenRollup(spark, str(tmp_path / "winners"))
    rollup.apply("one", spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, tokens long"))
    assert sorted(map(tuple, rollup.totals().collect())) == [("a", "de", "v", 1, 4), ("b", "en", "v", 1, 7)]
