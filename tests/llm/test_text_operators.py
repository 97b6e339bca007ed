"""Text operators against plain restatements, on small texts made up for the tests."""

import collections
import math
import random
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from tripmart.llm import repeated_passages
from tripmart.llm.jobs import tokenizer_json
from tripmart.llm.language_id import UNDETERMINED, fit_profiles
from tripmart.llm.main_text import block_texts, hash_subtrees, main_texts, parse
from tripmart.llm.ngram_scoring import score_texts
from tripmart.llm.packing import TokenBytes, best_two_fit, pack_documents
from tripmart.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymised
from tripmart.llm.repeated_passages import remove_repeated_passages
from tripmart.llm.simhash_dedup import covering_masks, simhash_components, text_fingerprint
from tripmart.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, copy int, rate double, id long"


def docs(spark, texts, source=lambda i: "a"):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, source(i), 1, 0.5, 9) for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [None, "", " \n ", "one", "one", "Two words", "é" * 300, "x" * 50_000, words(1, 400), words(1, 400), words(1, 400) + " more"]


def groups(items, linked):
    label = list(range(len(items)))
    for a in range(len(items)):
        for b in range(a):
            if linked(items[a], items[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_masks_cover_every_pair_within_the_radius():
    draw = random.Random(5)
    masks = covering_masks(3)
    for _ in range(3000):
        bits = sum(1 << i for i in draw.sample(range(64), 3))
        assert any(mask & bits == 0 for mask in masks)


def test_simhash_groups_match_all_pairs(spark):
    base = words(2, 300).split()
    texts = ODD + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 15)]
    prints = [text_fingerprint(t) for t in texts]
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    rows = simhash_components(docs(spark, texts)).collect()
    assert {r.id: (r.fingerprint % 2**64, r.component) for r in rows} == {i: x for i, x in enumerate(zip(prints, want))}
    assert simhash_components(docs(spark, [])).count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    first, second, third = words(6, 80), words(7, 80), words(8, 80)
    rows = [(5, first), (9, first), (3, second), (5, second), (5, second), (None, third), (None, third), (None, None), (7, "")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {(5, first), (3, second), (None, third), (7, "")} and kept.count() == 4


def unrepeated(texts, window=200):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = True
        yield bytes(np.frombuffer(d, dtype=np.uint8)[~gone])


@pytest.mark.parametrize("max_run", [20_000, 3])
def test_repeated_passages_match_all_windows(spark, monkeypatch, max_run):
    monkeypatch.setattr(repeated_passages.partly_repeated, "__defaults__", (max_run,))
    shared = words(3, 90)
    texts = [t for t in ODD if t is None or len(t) < 5000] + ["ab" * 300, shared[:199], shared[100:299], shared[100:300]]
    texts += [words(i, 20) + shared[i : i + 230] + words(-i, 9) for i in range(1, 40)]
    rows = {r.id: bytes(r.kept) for r in remove_repeated_passages(docs(spark, texts)).collect()}
    assert rows == dict(enumerate(unrepeated(texts)))


def test_scores(spark):
    texts = ODD + [words(i % 5, 60) for i in range(60)]
    frame = docs(spark, texts)
    rows = {r.id: r for r in score_texts(frame, frame.doc_id % 4 != 0).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    mass = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, t in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(t), sum(w in counts for w in t))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / mass) for w in t))
    held_out = [rows[i] for i in range(0, len(texts), 4)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs(spark, []), F.lit(True)).count() == 0


def test_scores_know_pairs_seen_once(spark):
    learned = [words(i, 40) for i in range(8)]
    shuffled = [" ".join(random.Random(1).sample(t.split(), 40)) for t in learned]
    frame = docs(spark, learned + learned + shuffled)
    rows = {r.id: r for r in score_texts(frame, frame.doc_id < 8).collect()}
    for i in range(8, 16):
        assert rows[i].base_score == pytest.approx(rows[i + 8].base_score)
        assert rows[i].score > rows[i + 8].score + 20  # the same words, in an order that was seen once


def test_scores_of_repeated_and_missing_ids(spark):
    frame = docs(spark, ["a b", "a b", "c", None]).withColumn("doc_id", F.expr("case when text = 'a b' then 1 end"))
    rows = score_texts(frame, F.lit(True)).collect()
    assert sorted((r.id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 1, 1), (0, 2, 2), (1, 3, 3), (1, 3, 3)]


def test_languages(spark):
    alphabets = {"aa": "abcdef", "bb": "bghijk"}
    rows = []
    for i in range(120):
        lang, draw = ("aa", "bb")[i % 2], random.Random(i)
        rows.append((i, " ".join("".join(draw.choices(alphabets[lang], k=4)) for _ in range(25)), lang))
    frame = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", "bb"), (502, "abc fed", None)], "doc_id long, text string, lang string")
    profiles = fit_profiles(frame.where("doc_id < 80"))
    found = {r.doc_id: r.found for r in frame.select("doc_id", profiles.detect(frame.text).alias("found")).collect()}
    assert all(found[i].lang == lang and 0 < found[i].score <= 1 for i, _, lang in rows[80:])
    assert found[500].lang == found[501].lang == UNDETERMINED and found[502].lang == "aa"
    assert fit_profiles(frame.where("false")).names == ()


def test_permutations_are_one_to_one():
    for size in (1, 2, 7, 100, 366):
        assert sorted(permute(i, size, b"key", "test") for i in range(size)) == list(range(size))


def test_pseudonyms(spark):
    number = "453201511283036"
    card = number + luhn_digit(number)
    wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
    text = f"Write to ann.lee@mail.example.com, +1 (555) 010-9999, 10.0.200.7 on 2001-02-28, card {card}, order {wrong}, 2001-02-30."
    new, count = pseudonymise(text, b"key")
    assert count == 5 and len(new) == len(text) and wrong in new and "2001-02-30" in new
    for private in ("ann.lee", "010-9999", "10.0.200.7", "2001-02-28", card):
        assert private not in new
    moved = new.split("card ")[1][:16]
    assert luhn_digit(moved[:-1]) == moved[-1] and pseudonymise(f"x {card} y", b"key")[0] == f"x {moved} y"
    for before, after in (("", " 10.0.200.7"), ("", " 12 times"), ("", " 1998"), ("2023 ", " 33"), ("2001-02-28 ", "")):
        for value in ("+1 (555) 010-9999", "+44 20 7946 0958" if not after else "+1-555-010-9999", card, " ".join(card[i : i + 4] for i in range(0, 16, 4))):
            alone = pseudonymise(value, b"key")[0]
            assert alone != value and alone in pseudonymise(f"{before}{value}{after}", b"key")[0]
    frame = docs(spark, ODD)
    assert [r.p.text for r in frame.select(pseudonymised(frame.text, "key").alias("p")).collect()] == ODD


def test_dates_with_a_time_or_of_one_digit():
    moved = pseudonymise("2001-02-28", b"key")[0]
    assert pseudonymise("at 2001-02-28T10:00:05Z", b"key") == (f"at {moved}T10:00:05Z", 1)
    for date, form in (("3/4/2001", r"[1-9]/[1-9]/\d{4}"), ("13/4/2001", r"[1-3]\d/[1-9]/\d{4}"), ("2001-11-5", r"\d{4}-1[0-2]-[1-9]")):
        new, count = pseudonymise(date, b"key")
        assert count == 1 and new != date and re.fullmatch(form, new)
    assert pseudonymise("31/4/2001 2001-02-28Tx", b"key")[1] == 0


def test_a_date_has_one_pseudonym_however_written():
    year, month, day = pseudonymise("2001-02-03", b"key")[0].split("-")
    assert pseudonymise("3/2/2001, 03.02.2001", b"key")[0] == f"{int(day)}/{int(month)}/{year}, {day}.{month}.{year}"
    year, month, day = pseudonymise("2001-12-31", b"key")[0].split("-")
    assert pseudonymise("12/31/2001 31/12/2001", b"key") == (f"{month}/{day}/{year} {day}/{month}/{year}", 2)


def test_national_phone_numbers_are_linked_and_plain_numbers_stay():
    new = pseudonymise("+1 (555) 010-9999", b"key")[0]
    assert pseudonymise("call (555) 010-9999 or 555-010-9999.", b"key") == (f"call {new[3:]} or {new[4:7]}-{new[9:]}.", 2)
    for plain in ("5550109999", "555 010 9999", "1-555-010-9999-2", "pages 555-010", "555.010.99990", "(555) 0109"):
        assert pseudonymise(plain, b"key") == (plain, 0)


def test_sources_without_text_are_not_repeated(spark):
    frame = docs(spark, [words(i, 20) for i in range(1000)] + [None] * 6 + [""] * 4, lambda i: "a" if i < 1000 else "empty")
    for weights in (None, {"a": 1, "empty": 1}):
        count = {r.source: r["count"] for r in mix_sources(frame, weights=weights).groupBy("source").count().collect()}
        assert 850 < count["a"] < 1150 and count.get("empty", 0) < 30
    assert mix_sources(frame, weights={"a": 1}).where("source = 'empty'").isEmpty()


def test_mixing_reaches_the_shares(spark):
    texts = [words(i, 4) for i in range(3000)]
    frame = docs(spark, texts, lambda i: None if i % 3 else "small" if i % 30 == 0 else "b")
    mixed = mix_sources(frame, weights={"small": 1, "b": 1})
    assert mixed.columns == frame.columns
    share = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(share) == {"small", "b"} and 0.8 < share["small"] / share["b"] < 1.25
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(frame.repartition(7), weights={"small": 1, "b": 1}).collect()))
    assert mix_sources(docs(spark, ODD)).columns == frame.columns and mix_sources(docs(spark, [])).count() == 0


def test_mixing_repeats_small_sources_as_often_as_needed(spark):
    frame = docs(spark, [words(i, 4) for i in range(5000)], lambda i: "small" if i < 10 else "b")
    share = {r.source: r["count"] for r in mix_sources(frame, weights={"small": 1, "b": 4}).groupBy("source").count().collect()}
    assert share["small"] == pytest.approx(1000, rel=0.15) and share["b"] == pytest.approx(4000, rel=0.1)


def test_tokens_equal_the_tokenizer():
    content = tokenizer_json()
    plain, fast = Tokenizer.from_str(content), TokenBytes(content)
    for text in ["", "a  b\tc\r\nd", "it's don't 'll, x's.", "ΟΔΥΣΣΕΥΣ. İx é", "<|endoftext|> a", "..., 12.5 a1", "日本語 हिन्दी 🙂", words(4, 50)]:
        assert np.frombuffer(fast.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 2000)
    bins, offsets = best_two_fit(lengths, 100)
    assert bins.max() + 1 <= math.ceil(lengths.sum() / 100) * 1.02
    rows = pack_documents(docs(spark, ODD * 3), tokenizer_json(), shard_pieces=20).collect()
    used = collections.defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
    for parts in used.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert {r.doc_id for r in rows} == set(range(len(ODD) * 3)) and pack_documents(docs(spark, []), tokenizer_json()).count() == 0


def page_texts(spark, pages):
    return {r.id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


def test_templates_around_every_text(spark):
    around = "<div><p>All about trees</div>{}<div>All rights reserved by the owner</div>"
    pages = [(i, "//a.example", around.format(f"<p>Text {i}")) for i in range(6)]
    pages += [(i, "//b.example", around.format(f"<span>Text {i}</span>").replace("p>", "span>")) for i in range(6, 12)]
    copies = [(i, "//c.example", "<div><p>One text</div>") for i in range(12, 18)]
    assert page_texts(spark, pages + copies) == {i: f"Text {i}" if i < 12 else "One text" for i in range(18)}


def test_templates_of_one_section_of_a_large_host(spark):
    box = "<div><b>Offers of the week</b></div>"
    pages = [(i, "//a.example", f"{box if i < 6 else ''}<p>Text {i}") for i in range(60)]
    assert page_texts(spark, pages) == {i: f"Text {i}" for i in range(60)}


def test_templates_go_before_the_article_is_chosen(spark):
    pages = [(i, "//a.example", f"<article>Read this too</article><p>Text {i}") for i in range(6)]
    pages += [(i, "//b.example", f"<article>Read {i}</article><main><p>The long text {i}</main>") for i in range(6, 9)]
    assert page_texts(spark, pages) == {i: f"Text {i}" if i < 6 else f"The long text {i}" for i in range(9)}


def test_classes_around_the_article_do_not_delete_it(spark):
    text, comments = "A long enough text. " * 5, "<div class='comments'><article>Nice!</article></div>"
    frames = [
        "<div class='content has-sidebar'><article>{}</article>" + comments + "</div>",
        "<article class='post comments-open'>{}</article>" + comments,
        "<div id='page' class='no-sidebar'><div class='nav'>Menu</div><p>{}</div>",
        "<form action='/'><main><div class='share-bottom'><p>{}</p></div></main>" + comments + "</form>",
        "<article><p>{}<form><p>Your name</form></article>",
    ]
    pages = [(i, None, f.format(text)) for i, f in enumerate(frames)] + [(9, None, "<p>So <math><mi>x</mi>=<mn>2</mn></math> holds")]
    assert page_texts(spark, pages) == {**{i: text.strip() for i in range(len(frames))}, 9: "So x=2 holds"}


def test_menus_are_counted_but_never_match_the_article():
    page = parse("<nav><a>Home</a><p>Tall ships</p></nav><article><h1>Ships</h1><div class='sidebar'><p>Tall ships</p></div><div>Tall ships</div></article>")
    nav, article = page.children
    hashes = hash_subtrees(page)
    assert {nav.hash, article.children[1].hash, article.children[2].hash} <= hashes
    assert block_texts(page, frozenset({nav.hash, article.children[1].hash})) == ["Ships", "Tall ships"]


def test_a_teaser_in_a_menu_does_not_delete_the_words_from_the_article(spark):
    pages = [(i, f"http://a.example/{i}", f"<aside><p>Tall ships sail.</p></aside><article><p>{'Tall ships sail.' if i == 1 else 'Other words.'}</p><p>Text {i} goes on.</p></article>") for i in range(1, 8)]
    assert page_texts(spark, pages)[1] == "Tall ships sail.\nText 1 goes on."


def test_an_article_at_several_addresses_stays(spark):
    text = "<div><div>The first part of it.</div><p>And then the second, which is longer.</div>"
    pages = [(i, "//a.example", f"<article>{text}</article><p>Line {i}") for i in range(5)]
    pages += [(i, "//b.example", f"{text}<p>Line {i}") for i in range(5, 10)]
    both = "The first part of it.\nAnd then the second, which is longer."
    assert page_texts(spark, pages) == {i: both if i < 5 else f"{both}\nLine {i}" for i in range(10)}


def test_broken_markup_takes_time_in_proportion_to_its_length():
    for piece in ("<a ", "<a '", '<b title="', "<", "</i", "<b><p></i>", "<b>", "<!-", "<li><ul>"):
        started = time.process_time()
        parse(f"<p>Text {piece * 40_000}")
        assert time.process_time() - started < 8, piece
    broken = parse("<p>One <a title='1 > 0'>two</a> <a href='x <b>three</b> 4 < 5")
    assert block_texts(broken, frozenset()) == ["One two <a href='x three 4 < 5"]


def test_main_texts(spark):
    menu = "<div><span>Start</span> <a href='/'>All pages</a></div>"
    pages = [(i, f"https://host.example/{i}", f"<body>{menu}<div><p>Text {i} &amp; more<p>Second {i}</div><ul class='site-menu'><li>x</ul>") for i in range(9)]
    article = "<nav>no</nav><article><h1>Head</h1><p>A <b>bold</b>\n word<br><script>'</p>'</script><p>End<div class=comments><p>Hi</div></article><footer>no"
    pages += [(20, None, None), (21, "//other.example", ""), (22, "//other.example", article), (23, None, "plain < text")]
    rows = page_texts(spark, pages)
    assert rows == {**{i: f"Text {i} & more\nSecond {i}" for i in range(9)}, 20: "", 21: "", 22: "Head\nA bold word\nEnd", 23: "plain < text"}
