"""Each corpus operator against a plain computation over small built rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import html_text, language, line_dedup, packing, simhash, toxicity
from encore.llm.decontamination import benchmark_leaks
from encore.llm.passage_dedup import remove_repeated_passages
from encore.llm.pseudonyms import pseudonymise
from encore.llm.quality_rules import judge_documents

SCHEMA = "doc_id bigint, text string, n_words string"  # the last clashes with a result column
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pre", "sto") for b in ("ren", "dal", "vi", "tosk", "ba", "gul")]


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with null, empty, blank, very long and repeated texts, and null ids."""
    near = prose(1, 300)
    rows = [
        (1, near), (2, near), (3, near + " end"), (4, prose(2, 40)), (5, None), (6, ""), (7, " \n\t\n "),
        (8, prose(3, 30_000)), (9, "x" * 200_000), (4, prose(2, 40)), (None, prose(4, 50)), (None, None),
        (10, "Shared line.\n" + prose(5, 30) + "\n shared LINE.\t"), (11, "shared line.\nown"), (12, "one two"),
        (13, "Ünï çödé ß\n\n\x0b" + prose(6, 12)),
    ]
    return spark.createDataFrame([(i, t, "kept?") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_figures(odd, empty):
    rows = judge_documents(odd).collect()
    assert len(rows) == odd.count()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        marked = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(marked))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(marked) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert judge_documents(empty).count() == 0


def test_quality_removes_lines_first(spark):
    prose_line = prose(7, 40) + "."
    menu = " | ".join(WORDS[:30])
    texts = [prose_line + "\nAll rights reserved.", menu + "\n" + prose(8, 12) + ".", " ".join(w + "!!" for w in WORDS)]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False]
    assert rows[0].clean_text == prose_line


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(odd, empty, keep_first):
    rows = line_dedup.drop_repeated_lines(odd, min_documents=2, keep_first=keep_first).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[11].text == "own" and by_id[11].n_dropped == 1
    assert by_id[10].text == (("Shared line.\n" if keep_first else "") + prose(5, 30))
    assert (by_id[5].text, by_id[5].n_lines, by_id[5].n_dropped) == ("", 1, 0)
    assert by_id[1].text == (prose(1, 300) if keep_first else "") and by_id[2].text == ""
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_of_a_hot_key_over_many_tasks(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('hot\\nown ', id) AS text").repartition(16)
    rows = line_dedup.drop_repeated_lines(docs, min_documents=3000).collect()
    assert all(r.text == f"own {r.doc_id}" for r in rows) and len(rows) == 3000
    assert all(r.n_dropped == 0 for r in line_dedup.drop_repeated_lines(docs, min_documents=3001).collect())


def test_near_duplicates(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    prints = {r.fingerprint & (2**64 - 1) for r in rows}
    root = {p: p for p in prints}
    for _ in prints:  # labels spread until nothing changes
        root = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
    groups: dict = {}
    for r in rows:
        groups.setdefault(root[r.fingerprint & (2**64 - 1)], []).append(r)
    for group in groups.values():
        smallest = min((r.doc_id for r in group if r.doc_id is not None), default=None)
        assert all(r.component_id == smallest for r in group)
        assert len({(r.doc_id, r.text_key) for r in group if r.representative}) == 1
    assert simhash.fingerprint_of("", 4) == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_links_of_large_buckets_and_long_chains(spark):
    rnd = random.Random(5)
    values = {rnd.getrandbits(64) for _ in range(50)}
    base = rnd.getrandbits(64)
    values |= {base ^ (1 << a) ^ (1 << b) for a in range(0, 30) for b in range(0, 30)}  # a dense cluster
    chain = rnd.getrandbits(64)
    for i in range(16):
        values.add(chain := chain ^ (0b1111 << (4 * i)))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    got = {r.node: r.root for r in simhash.connected(simhash.fingerprint_links(frame, 4, limit=40)).collect()}
    expected = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for v in signed:
            low = min(expected[w] for w in signed if ((v ^ w) & (2**64 - 1)).bit_count() <= 4)
            changed |= low != expected[v]
            expected[v] = low
    assert {v: got.get(v, v) for v in signed} == expected


def test_packing_round_trip(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd, path).collect()
    texts = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd.collect())
    sequences: dict = {}
    pieces: dict = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, tuple(ids)))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert sum(r.length for r in rows) == sum(len(t) * n for t, n in texts.items())
    for (doc_id, n), found in pieces.items():
        if doc_id not in (4, None):  # ids that occur once
            assert sum((p for _, p in sorted(found)), ()) in texts
    assert len(sequences) <= sum(r.length for r in rows) // 2048 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_word_table_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(path)
    for text in ["It's THE end... we'll see", "ΟΔΟΣ İstanbul ﬁn", "á b c d", "<|endoftext|> x<|startoftext|>", "42nd 3.14!!", "é'S"]:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_take_only_the_vocabulary_model(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordIds(path)
    monkeypatch.setattr(words, "encode", None)  # the whole tokenizer, several times slower
    for text in ["The café’s “Straße” isn't 42½ m² – they'RE sure", "Ёлка, МИР! Łódź's", "a''s 'tis rock'n'roll\x00 !'s _x_"]:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_table_stays_small_and_right():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words, rnd = Tokenizer.from_file(path), packing.WordIds(path, limit=50), random.Random(7)
    characters = words.plain + "'strevlmd <|>" * 20 + "\u0301İΣς中\x85\x1c"
    for _ in range(3000):
        text = "".join(rnd.choices(characters, k=30))
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(words) <= 50 + 60 and len(words.older) <= 50 + 60  # a text is never cut short


def test_benchmark_leaks(spark, odd, empty):
    item = prose(20, 40)
    changed = item.split()
    changed[20] = "other"
    docs = [(1, prose(21, 200) + " " + item.upper() + " " + prose(22, 90)), (2, " ".join(changed)), (3, prose(23, 500)), (4, None), (1, item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, prose(24, 30))], "item_id bigint, text string")
    rows = benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()
    found = sorted((r.doc_id, r.item_id, r.start_word, r.n_words, round(r.similarity, 3)) for r in rows)
    # one word of 40 changed: 31 of 36 shingles stay
    assert found == [(1, 7, 0, 40, 1.0), (1, 7, 200, 40, 1.0)]
    assert {r.doc_id for r in benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), bench, 0.7).collect()} == {1, 2}
    assert benchmark_leaks(odd, bench).count() == 0 and benchmark_leaks(empty, bench).count() == 0


def test_toxic_clauses(spark):
    insults = {"blorg": 8.0, "snark*": 8.0}  # made-up insults
    texts = ["You are a blorg.", "you are not a blorg", "snarky thing", "a fine day", "", None, "theblorg", "I will kill you"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in frame.select(toxicity.toxicity_score(insults, -2.0)).collect()]
    assert scores[0] > 0.99 and scores[2] > 0.99 and scores[7] > 0.9
    assert scores[1] < scores[0] and scores[3] == scores[4] == scores[5] == scores[6] < 0.2


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, prose(i, 60) + (f" {WORDS[i % 30]} blorgix {prose(i, 5)}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)]
    insults, prior = toxicity.learn_insults(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    assert any("blorgix".startswith(e.rstrip("*")) for e in insults) and prior < 0
    none = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    assert toxicity.learn_insults(none)[0] == {}


def test_language_by_compression(spark):
    a, b = "the cat and the dog were walking home ", "der hund und die katze gingen nach hause "
    rows = [(i, (a if i % 2 else b) * 3 + prose(i, 4), "en" if i % 2 else "de") for i in range(40)] + [(99, None, None)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    frame = spark.createDataFrame([(t,) for t in ["the cat and the dog were walking", "die katze gingen nach hause", None, "", "123 !!"]], "text string")
    found = [r[0] for r in frame.select(language.identify_language(learned)["lang_pred"]).collect()]
    assert found == ["en", "de", "und", "und", "und"]
    close = spark.createDataFrame([("the der and und",), ("the cat and the dog were walking home",)], "text string")
    strict = [r[0] for r in close.select(language.identify_language(learned, min_margin=0.2)["lang_pred"]).collect()]
    assert strict == ["und", "en"]  # a text of both languages is rejected
    assert frame.select(language.identify_language({})["lang_pred"].alias("x")).distinct().collect()[0].x == "und"


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>Cookies</div><article><h1>Head  {i}</h1><p>First &amp; {i}<p>Second<br>line</article>"
        "<section id=comments><p>Me too</p></section><footer>&copy; site</footer>"
    )
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(12)] + [(20, None, None), (21, "x", "<p>open <b>text"), (21, "x", "")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = Counter((r.page_id, r.text) for r in got)
    # `Second` and `line` stand on every page, but in the article
    assert texts == Counter([*[(i, f"Head {i}\n\nFirst & {i}\n\nSecond\n\nline") for i in range(12)], (20, ""), (21, "open text"), (21, "")])


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article class="post category-social"><p>Own words.</p></article>', "Own words."),
        ('<div id="search-results"><article><p>Own words.</p></article></div>', "Own words."),
        ("<article><p title=it's>Own words.</p><p>It's more.</p></article>", "Own words.\n\nIt's more."),
        ('<article><p>Own words.</p><section class="comments"><article class="comment"><p>Hi!</p></article></section></article>', "Own words."),
        ('<div id="comments"><article><p>Hi!</p></article></div><p>Own words.</p>', "Own words."),
        ("<article><p>Own words.</p><div class='share-bar'>Tell all</div></article>", "Own words."),
        ("<p>Own words.</p><div class=site-footer>Imprint</div>", "Own words."),
    ],
)
def test_names_of_regions_around_an_article(page, text):
    assert html_text.select_blocks(page, None, None) == text


@pytest.mark.parametrize("piece", ["<a ", "<!", "<script ", "<p title='", '<p x="', "<!--", "<", "</div>", "<b =' \""])
def test_broken_pages_take_linear_time(piece):
    started = time.process_time()
    html_text.select_blocks(piece * (1_000_000 // len(piece)), None, None)
    assert time.process_time() - started < 10


def test_toxicity_of_a_long_text_takes_linear_time(spark):
    text = "you are a zorgo " * 60_000  # one clause with a made-up insult
    rows = spark.createDataFrame([(text,), (text.replace("zorgo ", "zorgo. "),)], "text string")
    started = time.monotonic()
    scores = [r[0] for r in rows.select(toxicity.toxicity_score({"zorgo": 5.0}, -2.0)).collect()]
    assert min(scores) > 0.99 and time.monotonic() - started < 20


def test_page_text_with_inline_links(spark):
    menu = "<div><p><a href=/a>One page</a> <a href=/b>Another page</a></div>"
    pages = {
        "plain": menu + "<div class=text><p>Head {i} and <a href=/x>a link</a> in running text</div>",
        "marked": menu + "<article><p><a href=/x>Only links {i}</a></article>",
    }
    rows = [(i, f"http://{host}.example/{i}", page.replace("{i}", str(i))) for host, page in pages.items() for i in range(3)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {(r.url.split("/")[2], r.page_id): r.text for r in got}
    assert texts == {
        **{("plain.example", i): f"Head {i} and a link in running text" for i in range(3)},
        **{("marked.example", i): f"Only links {i}" for i in range(3)},
    }


def test_page_text_of_copies(spark):
    copy, own = "<p>Site motto<div><p>One text<p>on many pages</div>", "<p>Site motto<div><p>Own text {i}</div>"
    rows = [(i, f"http://a.example/{i}", (copy if i < 30 else own).replace("{i}", str(i))) for i in range(50)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "One text\n\non many pages" if i < 30 else f"Own text {i}" for i in range(50)}


def test_pseudonyms_keep_format_and_links(spark, odd):
    text = "Card 4111 1111 1111 1111, call +1 (918) 555-2191 or mail jo.doe@mail.example on 2024-02-29 from 10.20.30.40."
    rows = [(1, text), (2, "again 4111 1111 1111 1111"), (3, "no data 12"), (4, None)]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    new = got[1].text
    assert got[1].n_replaced == 5 and got[3].text == "no data 12" and got[4].text == ""
    shape = re.compile(r"Card (\d{4} \d{4} \d{4} \d{4}), call \+\d \(\d{3}\) \d{3}-\d{4} or mail \w\w\.\w{3}@\S+ on \d{4}-\d\d-\d\d from (\d+\.){3}\d+\.")
    card = shape.fullmatch(new)[1]
    assert card != "4111 1111 1111 1111" and got[2].text == f"again {card}"
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    many = spark.range(2000).selectExpr("id AS doc_id", "date_format(date_add(DATE'2000-01-01', CAST(id AS INT)), 'yyyy-MM-dd') AS text")
    assert pseudonymise(many, "k").select("text").distinct().count() == 2000
    assert pseudonymise(odd, "k").count() == odd.count()


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_leave_no_value_readable_and_never_meet(spark):
    rnd = random.Random(7)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    numbers = ["4" + digits(n - 1) for n in (13, 15, 16, 19) for _ in range(500)]
    # numbers made up for the test, in many formats
    phones = [f"({digits(n)}) {digits(3)}-{digits(4)}" for n in (2, 3, 4) for _ in range(100)]
    phones += [f"+44 20 {digits(4)} {digits(4)}" for _ in range(100)] + [f"+{digits(3)} ({digits(4)}) {digits(3)}-{digits(4)}" for _ in range(100)]
    rows = list(enumerate(dict.fromkeys(numbers + phones)))
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    for i, text in rows:
        found = text in phones or luhn(text)
        assert got[i].n_replaced == found and (got[i].text != text) == found, (text, got[i])
        assert re.sub(r"\d", "0", got[i].text) == re.sub(r"\d", "0", text)
        assert text in phones or luhn(got[i].text) == found
    assert len({r.text for r in got.values()}) == len(rows)


def test_pseudonyms_spare_time_stamps_and_impossible_dates(spark, empty):
    rows = [(1, "at 1712345678901 or 1712345678904"), (2, "on 2023-02-30"), (3, "sum +12 34 56")]
    got = pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()
    assert {(r.doc_id, r.text, r.n_replaced) for r in got} == {(i, t, 0) for i, t in rows}
    assert pseudonymise(empty, "k").count() == 0


def test_pseudonyms_of_hexadecimal_keys(spark):
    keys = ["0123456789ABCDEF" * 2, "0123456789abcdef" * 4, "0123456789abCDEF" * 2]  # made up for the test
    rows = [(i, f'TOKEN = "{k}"') for i, k in enumerate(keys)] + [(3, "A" * 40), (4, "1" * 40)]
    got = pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in got] == [1, 1, 1, 0, 0]
    for r, k in zip(got, keys):
        assert k not in r.text and len(r.text) == len(k) + 10
    assert re.fullmatch(r'TOKEN = "[0-9A-Z]{32}"', got[0].text)


def test_repeated_passages(spark, odd, empty):
    passage = " Some words here make a sentence. And then another one follows it. The third one ends the whole passage."
    rows = [(1, prose(30, 40) + "." + passage), (2, "Mine." + passage + " Yours."), (3, prose(31, 60)), (4, None), (2, "Mine." + passage + " Yours.")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = Counter((r.doc_id, r.text) for r in got)
    assert texts == Counter([(1, rows[0][1]), (2, "Mine. Yours."), (2, "Mine. Yours."), (3, rows[2][1]), (4, "")])
    # one repeated sentence is no passage, not even with blank lines around it; two are, across a blank line
    one, two = prose(32, 20).replace(".", "") + ".", prose(33, 20).replace(".", "") + "."
    rows = [(1, f"A.\n\n{one}\n\nB."), (2, f"C.\n\n{one}\n\nD."), (3, f"E.\n\n{one}\n\n{two}\nF."), (4, f"G. {one} {two} H.")]
    texts = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert texts == {**dict(rows), 4: "G. H."}
    kept = {r.doc_id: r for r in remove_repeated_passages(odd).collect()}
    assert kept[1].text == prose(1, 300) and len(kept[2].text) < 50
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(5)
    known = [" " + " ".join(f"w{i}x{j}" for j in range(rng.randint(1, 9))) + "." for i in range(60)]
    texts = [rng.sample(known, rng.randint(0, 12)) for _ in range(150)] + [known[:5]] * 40
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        windows = {(i, j): tuple(text[i:j]) for j in range(len(text) + 1) for i in range(j - 1) if len("".join(text[i:j]).split()) >= 12}
        gone = {k for (i, j), window in windows.items() if window in seen for k in range(i, j)}
        seen |= set(windows.values())
        expected[doc_id] = ("".join(s for k, s in enumerate(text) if k not in gone), len(gone))
    documents = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = remove_repeated_passages(documents.repartition(3))
    # every text is searched once, and its runs are shuffled once
    assert got._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == expected
    assert sum(n for _, n in expected.values()) > 200


def test_repeated_passages_of_short_sentences(spark):
    talk = "".join(f"\n{w} {v}." for w, v in zip(WORDS, WORDS[9:27]))  # made-up dialogue of two words a line
    rows = [(1, "One." + talk + "\nTwo."), (2, "Three." + talk + "\nFour."), (3, "Five." + talk[: talk.index(".") + 1]), (4, "Six." + " Ha!" * 40)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "Three.\nFour." and got[3].text == rows[2][1]
    assert (got[2].n_sentences, got[2].n_removed) == (20, 18)
    assert got[4].text == "Six." + " Ha!" * 12  # the first run of twelve words stays whole


def test_repeated_passages_inside_sentences(spark):
    words = prose(34, 60).replace(".", "").split()
    clauses = ", ".join(" ".join(words[i : i + 6]) for i in range(0, 60, 6))
    plain = prose(35, 60).replace(".", "")
    rows = [(1, f"Here {clauses}, he said."), (2, f"There, {clauses}, they wrote."), (3, f"One {plain} two."), (4, f"Three {plain} four."), (5, f"Five, {clauses[:80]}, six.")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[5].text == rows[4][1]
    # the first clause differs, as it starts with another word in document 1
    assert got[2].text == f"There, {' '.join(words[:6])}, they wrote." and (got[2].n_sentences, got[2].n_removed) == (1, 1)
    assert got[4].text == "Three four."
