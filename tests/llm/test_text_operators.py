"""The text operators on small made-up texts: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import near_dedup
from crossledger.llm import line_dedup, toxicity
from crossledger.llm.bpe import Codec, bpe_round_trip
from crossledger.llm.decontamination import contamination, decontaminate
from crossledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from crossledger.llm.html_extraction import Page, extract_text
from crossledger.llm.line_dedup import dedup_lines, in_order, line_report
from crossledger.llm.near_dedup import band_shape, linked_pairs, near_duplicates
from crossledger.llm.quality import features, quality_scores
from crossledger.llm.quoted_replies import reply_ordered
from crossledger.llm.token_files import Encoder, ids_crc32, read_tokens, write_tokens
from crossledger.llm.toxicity import drop_toxic, toxicity_scores

# A column of the user's own may be named like one that an operator works with.
SCHEMA = "doc_id long, text string, kept string, score string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in texts], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_exact_duplicates(spark):
    rows = docs(spark, [(5, "a b"), (2, "ab"), (1, None), (9, " \n"), (7, "c"), (7, "c"), (None, "d"), (3, "x" * 200_000)])
    got = {r.doc_id: r for r in exact_duplicates(rows).collect()}
    assert (got[2].keep_id, got[2].kept, got[2].group_size) == (5, False, 2) and got[5].kept
    assert got[1].keep_id == 9 and got[7].group_size == 2 and got[None].kept
    assert got[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    left = drop_exact_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["3", "5", "7", "9", "None"]
    assert exact_duplicates(docs(spark, [])).count() == drop_exact_duplicates(docs(spark, [])).count() == 0


def test_linked_pairs_connect_what_brute_force_connects():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**40, 60)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.03, 0.1, 0.3]), rng.integers(0, 2**40, 60), base)) for _ in range(150)]

    def groups(pairs):
        top = list(range(150))

        def find(i):
            while top[i] != i:
                i = top[i]
            return i

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            top[b] = a
        return [find(i) for i in range(150)]

    every = []
    for a in range(150):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                every.append((a, b))
    found = linked_pairs(np.arange(150), sets, 85)
    assert set(map(lambda p: tuple(sorted(p, reverse=True)), found)) <= set(every)
    assert groups(found) == groups(every) and len(set(groups(every))) > 2


def test_near_duplicates(spark):
    text = words(1, 300)
    near, further = text.replace(text.split()[150], "changed"), text.replace(text.split()[50], "other").upper()
    rows = docs(spark, [(4, text), (8, near), (2, further), (3, words(2, 300)), (6, ""), (5, None), (9, "one two"), (1, "ONE  two"), (None, text)])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows).collect()}
    assert got[4] == (296, 2, False) and got[8] == (296, 2, False) and got[2] == (296, 2, True)
    assert got[3][1:] == (3, True) and got[6] == (0, 6, True) and got[5] == (0, 5, True)
    assert got[9] == (1, 1, False) and got[None][1:] == (None, True)
    assert near_duplicates(docs(spark, [])).count() == 0


def test_bands_fit_every_similarity():
    assert band_shape(85) == (36, 8)
    for percent in range(1, 101):
        bands, rows = band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands < 0.000012 and bands * rows <= 1200


def test_the_pipeline_drops_near_copies_from_80_percent(spark):
    text = words(7, 200).split()
    changed = [w if i not in (40, 90, 140, 190) else "other" for i, w in enumerate(text)]  # 176 of 216 shingles shared
    rows = docs(spark, [(1, " ".join(text)), (2, " ".join(changed))])
    assert [r.doc_id for r in near_dedup(spark, rows, "").collect()] == [1]
    assert all(r.kept for r in near_duplicates(rows, percent=85).collect())


def test_an_encoder_remembers_few_words_and_no_second_vocabulary(vocabulary):
    coder, library = Codec(vocabulary), Tokenizer.from_str(vocabulary)
    assert coder.library.get_vocab_size() == 0
    for start in range(0, 180_000, 20_000):
        text = " ".join(f"w{i:x}" for i in range(start, start + 20_000)) + " again, 日本 <|endoftext|>"
        ids = np.frombuffer(coder.encode([text])[0], "<u4").tolist()
        assert len(coder.words) <= 130_000 and len(coder.parts) <= 130_000
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_tokens_match_the_library_in_memory_and_in_files(spark, vocabulary, scratch):
    texts = [(3, "Hello, WORLD's don't"), (1, None), (2, "<|endoftext|>é ½ 日本\x1cİ."), (8, "ab" * 3000), (5, words(1, 2000))]
    library = Tokenizer.from_str(vocabulary)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    for row in bpe_round_trip(docs(spark, texts), vocabulary).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert row.decoded == library.decode(expected[row.doc_id], skip_special_tokens=False)
    write_tokens(docs(spark, texts), f"{scratch}/tokens", vocabulary, 1)
    start = 0
    for row in read_tokens(spark, f"{scratch}/tokens").withColumn("crc", ids_crc32("ids")).orderBy("doc_id").collect():
        ids = [*expected[row.doc_id], 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    write_tokens(docs(spark, []), f"{scratch}/none", vocabulary, 1)
    assert read_tokens(spark, f"{scratch}/none").count() == bpe_round_trip(docs(spark, []), vocabulary).count() == 0


def test_different_words_go_to_the_library_many_at_a_time(vocabulary):
    coder, library, asked = Encoder(vocabulary), Tokenizer.from_str(vocabulary), []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    coder.library, coder.stems = Counting(coder.library), Counting(coder.stems)
    rng = random.Random(3)
    rare = ["".join(rng.choices("aeinorstéß", k=9)) + rng.choice(["", ".", "!?"]) for _ in range(20_000)]
    letters = [f"{a}{chr(c)}{b}" for c in range(1, 0x370) for a, b in (("", ""), ("x", "Y."), ("E", "e!"))]
    for texts, most in (([" ".join(rare[i::50]) for i in range(50)], 200), ([*letters, "", " .. ", "a\u00a0b\u3000c <|endoftext|>."], 10**6)):
        asked.clear()
        expected = [[*library.encode(t, add_special_tokens=False).ids, 1] for t in texts]
        assert coder.encode(pa.array(texts), 1).to_pylist() == expected and len(asked) <= most


def test_contamination_in_one_part_and_in_several(spark):
    item = words(5, 12)
    bench = spark.createDataFrame([("b", item), ("a", "Short-item"), ("c", None), (None, None)], "item_id string, text string")
    rows = docs(spark, [(1, f"x {item.upper()} y"), (2, "a short item"), (3, None), (4, words(6, 500)), (5, " ".join(item.split()[:9]))])
    for limit in (10**6, 40):
        got = {r.doc_id: (r.n_words, r.hits, r.items) for r in contamination(rows, bench, max_chars=limit).collect()}
        assert got[1] == (14, list(range(1, 13)), ["b"]) and got[2] == (3, [1, 2], ["a"])
        assert got[3] == (0, [], []) and got[4] == (500, [], []) and got[5] == (9, [], [])
        assert sorted(r.doc_id for r in decontaminate(rows, bench, max_chars=limit).collect()) == [3, 4, 5]
    cleaned = {r.doc_id: r.text for r in decontaminate(rows, bench, remove="spans").collect()}
    assert cleaned[1] == "x  y" and cleaned[2] == "a " and cleaned[3] is None and cleaned[4] == words(6, 500)


def test_many_texts_are_anchored_at_once_and_copies_need_no_alignment(monkeypatch):
    long = words(3, 30) + ". "
    texts = ["", "One. Two. One.  Two.\nOne. Two.", "Alone.", long + "One. Two. " + long]
    owners, places, hashes = line_dedup.anchors(texts)
    found = {}
    for owner, place, value in zip(owners.tolist(), places.tolist(), hashes.tolist(), strict=True):
        found.setdefault(owner, {})[place] = found.get(owner, {}).get(place, []) + [value]
    # Line i and the next one: 4i + 1. A further occurrence: that place, and 2 more with the hash of the first one.
    assert sorted(found[1]) == [1, 5, 9, 11, 13, 15, 17, 19] and sorted(found[3]) == [0, 1, 5, 9, 12, 14]
    assert found[1][1] == found[1][11] == found[1][19] == found[3][5] and found[3][0] == found[3][14]
    assert all(len(set(values)) == len(values) for values in ([v for p, vs in f.items() if p % 4 < 2 for v in vs] for f in found.values()))
    assert set(found) == {1, 3} and len(line_dedup.anchors([])[0]) == 0

    parts = line_dedup.lines("\n".join(words(i, 6) for i in range(50)))
    monkeypatch.delattr(line_dedup, "runs")
    monkeypatch.delattr(line_dedup, "in_order")
    copied = [(4 * i + 1, 7, 4 * (i + 20) + 1) for i in range(49)]
    assert line_dedup.repeated_lines(parts, copied) == (set(range(50)), {7})


def test_repeated_passages_go_from_the_later_document(spark):
    passage = ". ".join(words(i, 12) for i in range(5)) + ". "
    own = [words(i, 40) + ". " for i in (11, 12, 13)]
    rows = docs(spark, [(1, own[0] + passage), (2, own[1] + passage + own[2]), (3, passage), (4, "Short line.\n" + own[2][:50]), (5, "Short line."), (6, None), (None, passage)])
    got = {r.doc_id: r for r in line_report(rows).collect()}
    assert got[1].text == own[0] + passage and got[2].text == own[1] + own[2] and got[2].repeats == [1]
    assert got[3].text == "" and got[3].removed_words == 60
    assert got[5].text == "Short line." and got[6].text is None and got[None].text == passage
    assert dedup_lines(rows).columns == rows.columns and dedup_lines(docs(spark, [])).count() == 0
    assert in_order([(0, 5), (1, 1), (2, 2), (3, 9), (4, 3)]) == [1, 2, 4]


def test_short_lines_belong_to_the_passage_around_them(spark):
    copy = "Indeed.\n" + ". ".join(words(i, 12) for i in range(4)) + ". Really."
    menu = "\n".join(f"Item {i}" for i in range(20)) + "\n"
    unspaced = "".join(chr(0x4E00 + 37 * i % 5000) + "。" * (i % 20 == 19) for i in range(100))
    own = [words(i, 40) + ".\n" for i in (21, 22, 23)]
    rows = docs(spark, [(1, copy), (2, copy), (3, own[0] + menu), (4, menu + own[1]), (5, unspaced), (6, own[2] + unspaced), (7, "Indeed. Really.")])
    got = {r.doc_id: r.text for r in line_report(rows).collect()}
    assert got[1] == copy and got[2] == "" and got[3] == own[0] + menu and got[4] == own[1]
    assert got[5] == unspaced and got[6] == own[2] and got[7] == "Indeed. Really."


def test_passages_go_in_any_order_and_number(spark):
    long, short = (". ".join(words(seed + i, 12) for i in range(n)) + ".\n" for seed, n in ((40, 6), (50, 3)))
    own = [words(i, 40) + ".\n" for i in (31, 32, 33)]
    rows = docs(spark, [(1, long + own[0] + short), (2, short + own[1] + long), (3, short + long), (4, short + own[2] + short + long + short)])
    got = {r.doc_id: r.text for r in line_report(rows).collect()}
    assert got == {1: long + own[0] + short, 2: own[1], 3: "", 4: own[2]}


def labelled(spark, bad, good, label):
    rng = random.Random(3)
    texts = [(i, bad(rng) if i % 4 == 0 else good(rng)) for i in range(600)]
    marks = [(i, int(label == "quality") ^ int(i % 4 == 0)) for i, _ in texts]
    return docs(spark, [*texts, (1000, None), (1001, ""), (None, "x")]), spark.createDataFrame(marks, f"doc_id long, {label} int")


def held_out_accuracy(scores, labels, label):
    rows = scores.where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {label})) AS a", "count(*) AS n").first()
    assert rows.n > 80
    return rows.a


def test_toxicity_is_learned(spark):
    def good(rng):
        return " ".join(rng.choices([f"wort{i}" for i in "abcdefgh"], k=40))

    # "zork" is made up and stands for an insult that only the labels know.
    rows, labels = labelled(spark, lambda rng: f"{good(rng)} zork{rng.choice('abcde')} {good(rng)}", good, "toxic")
    scores = toxicity_scores(rows, labels)
    assert held_out_accuracy(scores, labels, "toxic") > 0.95
    assert scores.where("score BETWEEN 0 AND 1").count() == 603
    assert drop_toxic(rows, labels).columns == rows.columns
    assert toxicity_scores(docs(spark, [(1, None)]), labels.limit(0)).first().score == 0


def test_toxicity_features_of_odd_texts():
    # Made-up texts; "zork" stands for an insult that only the labels know.
    lexicon = frozenset(["zork-", "ß", "idiot"])
    known, starts = toxicity.toxic_words(lexicon), toxicity.toxic_starts(lexicon)
    assert toxicity.features(" \n", known, starts) == toxicity.features("", known, starts) == [0.0] * 12

    text = "You ZORKER! ID1OT a1b2c3d\tß ÉTÉ fool"
    words = ["you", "zorker", "id", "ot", "a", "b", "c", "d", "ß", "été", "fool"]
    for text, words in ((text, words), (text.replace("É", "E"), words), (text.replace("ß", "x"), words)):
        n, chars = len(words), len(text)
        hits = 3 if "ß" in text else 2  # zorker, which is near "you", ß and fool
        capitals = len("YZORKERIDOTETE")
        expected = [1 / n, hits / n, np.log1p(hits), hits / n, 1 / n, 1 / n, capitals / chars, 1 / chars, 0, 3 / n, 1 / n, np.log1p(7)]
        assert toxicity.features(text, known, starts) == pytest.approx(expected)
    # Words are looked up only if they begin like a toxic one; these three are disguised words in plain letters.
    assert set(known) - {"idiot", "aib", "ced"} == {"zorker", "ß"}


def test_quality_is_ranked(spark):
    def good(rng):
        return words(rng.random(), 50)

    rows, labels = labelled(spark, lambda rng: good(rng).upper().replace(" ", "!! "), good, "quality")
    scores = quality_scores(rows, labels)
    assert held_out_accuracy(scores, labels, "quality") > 0.95
    assert scores.where("score BETWEEN 0 AND 1").count() == 603
    assert quality_scores(docs(spark, []), labels.limit(0)).count() == 0


def test_quality_learns_from_all_pairs_of_labelled_texts(spark):
    # 40 made-up texts, each 750 times and labelled good the more often the fewer signs it has; all have
    # 20 words. So a longer text without a label shows that its length has no weight.
    texts = [" ".join(w + "!!" * (i * k % 40 < i) for k, w in enumerate(words(i, 20).split())) for i in range(40)]
    texts.append(words(40, 5000))
    ids = range(30_000)
    good = [int(zlib.crc32(f"made up {i}".encode()) % 50 >= i % 40) for i in ids]
    scores = quality_scores(
        spark.createDataFrame([*((i, texts[i % 40]) for i in ids), (30_000, texts[40])], "doc_id long, text string"),
        spark.createDataFrame(list(zip(ids, good, strict=True)), "doc_id long, quality int"),
    )
    got = [r.score for r in scores.where("doc_id < 40 OR doc_id = 30000").orderBy("doc_id").collect()]

    # The same over all pairs of the 40 texts, each counted as often as labelled texts form it.
    n = np.zeros((2, 40))
    for i in ids:
        n[good[i], i % 40] += zlib.crc32(str(i).encode()) % 5 != 0
    x = np.array([features(t) for t in texts])
    gap, share = x[:40, None] - x[None, :40], np.outer(n[1], n[0]) / n[1].sum() / n[0].sum()
    ridge = 1e-4 * np.einsum("ij,ijk->k", share, gap**2)
    ridge[ridge == 0] = 1
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        wrong = 1 / (1 + np.exp(gap @ weights))
        slope = ridge * weights - np.einsum("ij,ijk->k", share * wrong, gap)
        bend = np.einsum("ij,ijk,ijl->kl", share * wrong * (1 - wrong), gap, gap)
        weights -= np.linalg.solve(bend + np.diag(ridge), slope)
    raw = x @ weights
    ranked = np.sort(np.repeat(raw[:40], n.sum(0).astype(int)))
    bad = n[0].sum() / n.sum()
    threshold = np.mean([ranked[int((bad + d) * len(ranked))] for d in (-0.003, 0.003)])
    expected = 1 / (1 + np.exp(threshold - raw) * 7 / 3)
    assert np.allclose(got, expected, atol=1e-3)


def test_main_text_of_pages(spark):
    # Made-up pages: one with semantic tags, one with named divisions, one cut off, and odd ones.
    pages = [
        "<head><title>T</title></head><nav><a>Home</a></nav><article><h1>Head &amp; tail</h1><p>A  <b>b</b>old\nword.<br>1 < 2"
        "<section class='comments'><p>I like this text a lot, and I say so.</p></section></article><footer>F</footer>",
        "<div class=menu><a>Home</a></div><div><p>A long sentence with many words, which stands in the middle of the page.</p></div>",
        "<article><p>Cut off <a hr",
        None,
        "",
    ]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    got = [r.text for r in extract_text(rows).orderBy("page_id").collect()]
    assert got[0] == "Head & tail A bold word. 1 < 2" and got[1].startswith("A long sentence")
    assert got[2:] == ["Cut off", "", ""]


def test_names_alone_do_not_hide_an_article(spark):
    # Made-up pages whose layout names hold words like "sidebar", and hidden elements that never end.
    says = "This sentence is a part of the article, and it has more than twenty words, so that its length speaks for it as well."
    names = ("post with-sidebar", "elementor-widget-container", "content share-enabled")
    pages = [f"<nav><a>Home</a></nav><article><div class='{n}'><p>{says}<p>{says}</div></article>" for n in names]
    pages += [f"<article><p>{says}</p>{tag}<p>{says}</p></article>" for tag in ("<svg/>", "<button>", "<object>")]
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r.text for r in extract_text(rows).collect()] == [f"{says} {says}"] * 6


def test_replies_are_linked_by_quotes(spark):
    # Made-up mails of two conversations at the same time; "Asleep." is written in both.
    mails = [
        (10, "ann", "How are you?\nAnd the cat?"),
        (11, "eve", "Where is the dog?"),
        (12, "bob", "> and the  CAT?\nAsleep."),
        (13, "dan", "> Where is the dog?\r\nAsleep."),
        (14, "ann", "> how are you?\nI asked first."),
        (15, "ann", ">> And the cat?\n> Asleep.\n\nGood."),
        (16, "eve", ">> Where is the dog?\n> Asleep.\nPoor dog."),
        (17, "eve", "> never written\nHello"),
        (18, "bob", None),
        (18, "bob", None),
        (None, "bob", "> How are you?"),
    ]
    rows = spark.createDataFrame(mails, "message_id int, role string, text string").withColumn("depth", F.lit("own"))
    found = reply_ordered(rows).collect()
    got = {r.message_id: r for r in found}
    assert len(found) == len(mails) and got[12].text == "Asleep." and got[15].text == "Good." and got[18].text == ""
    assert {i: r.reply_to for i, r in got.items() if r.reply_to} == {12: 10, 13: 11, 14: 10, 15: 12, 16: 13}
    assert [(got[i].conversation, got[i].depth) for i in (10, 15, 16, 17)] == [(10, 0), (10, 2), (11, 2), (17, 0)]
    assert got[None].conversation is None and got[None].n_quoted == 1
    assert [r.message_id for r in found if r.conversation == 10] == [10, 12, 14, 15]
    assert reply_ordered(rows.limit(0)).count() == 0


def test_many_conversations_are_told_apart_without_their_ids(spark):
    # Made-up mails: half of them only say "Thanks.", and every mail quotes the one before it with its quotes.
    rng, mails = random.Random(5), []
    threads = {start: (start, "") for start in range(300)}
    for number in range(3000):
        start = number if number < 300 else rng.randrange(300)
        own = "Thanks." if number >= 300 and rng.random() < 0.5 else words(number, 5)
        last = threads[start][1]
        text = "\n".join([">" + line for line in last.split("\n") if line] + [own])
        mails.append((number, start, text))
        threads[start] = (number, text)
    rows = spark.createDataFrame(mails, "message_id long, expected long, text string")
    got = {r.message_id: r.conversation for r in reply_ordered(rows.withColumn("role", F.lit("x"))).collect()}
    assert got == {number: start for number, start, _ in mails}


def test_passage_stitched_from_two_documents_stays(spark):
    one, other, own = (". ".join(words(seed, 7) for _ in range(2)) + ". " for seed in (71, 72, 73))
    texts = [(1, words(74, 30) + ". " + one), (2, words(75, 30) + ". " + other), (3, own + one + other + words(76, 20)), (4, own + one + other + words(76, 20))]
    left = {r.doc_id: r.text for r in dedup_lines(docs(spark, texts)).collect()}
    assert left[3] == texts[2][1] and left[4] == ""


def test_broken_pages_are_read_in_linear_time():
    article = "<article><p>" + "The text of the page. " * 20 + "</p></article>"
    started = time.monotonic()
    for part in ("<b ", "<!x ", "<b '", '<b "', "</p>", "<!-- ", "<", "<style ", "<p>", "<li></ul>"):
        Page(article + part * (1_000_000 // len(part)))
    nested = Page("<div>" * 100_000 + "deep" + "</b></section>" * 50_000)
    assert nested.pieces[-1][1] == ["deep"]
    assert time.monotonic() - started < 60
    assert Page("a <!-- b > c").pieces == Page("a <!-- b").pieces == Page("a ").pieces
