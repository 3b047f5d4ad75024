"""Tokens, languages, toxicity, licences and pages: exact round trips and held-out accuracy."""

import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))
from texts import SCHEMA, frame, invented, lower

from fleetloom.llm.languages import learn_languages, predict_languages
from fleetloom.llm.licences import NAMES, scan_licences
from fleetloom.llm.main_text import extract_main_text, main_text
from fleetloom.llm.packing import fill_windows, pack_documents, read_tokenizer
from fleetloom.llm.pieces import CharacterMap, PieceEncoder, encode_pieces, read_model
from fleetloom.llm.toxicity import Lexicon, density, labelled_sample, learn_lexicon, score_toxicity


def test_more_languages_than_a_word_has_bits(spark):
    # Made-up languages: the letters of each are its own.
    rng = random.Random(2)
    rows = [(n, "".join(chr(0x4E00 + 50 * n + rng.randrange(12)) for _ in range(60)), f"l{n:02d}") for n in range(70) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_languages(docs, learn_languages(docs)).collect()
    assert len(found) == 210 and all(r.lang_pred == f"l{r.doc_id:02d}" and r.score > 0.9 for r in found)


def test_packing_holds_every_token_once(spark):
    rows = [r for r in invented() if r[0] not in (None, 10)]
    library = Tokenizer.from_str(read_tokenizer())
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows}
    packed = pack_documents(frame(spark, rows).repartition(3), read_tokenizer(), window=256).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        documents[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id])
    assert {i: b"".join(p for _, p in sorted(d.items())) for i, d in documents.items()} == {i: v.tobytes() for i, v in ids.items()}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert total <= 256 and total & (total - 1) == 0 and {r.window for r in pieces} == {total}
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
    steps = defaultdict(set)
    for r in packed:
        steps[r.step_id].add((r.window, r.sequence_id))
    assert all(len(s) <= 8 and len({w for w, _ in s}) == 1 for s in steps.values())


def test_documents_go_to_windows_of_their_length():
    lengths = [5000] * 3 + [1500] * 40 + [700] * 100 + [100] * 900
    windows, left = fill_windows([(i, 0, n) for i, n in enumerate(lengths)], 2048, False)
    longest = defaultdict(list)
    for pieces in windows:
        longest[sum(p[2] for p in pieces)].append(max(p[2] for p in pieces))
    assert {n: len(of) for n, of in longest.items() if n > 512} == {2048: 46, 1024: 103} and len(longest[512]) > 60
    assert all(2 * m > n for n in (2048, 1024) for m in longest[n]) and len(longest) == 3
    assert sum(n * len(of) for n, of in longest.items()) + sum(p[2] for p in left) == sum(lengths)


def test_added_tokens_in_a_text_have_their_own_ids(spark):
    # Made up for the test: texts that hold the name of the tokenizer's end token, whole and in part.
    rows = list(enumerate(["a  <|endoftext|>  b", "<|endoftext|><|endoftext|>", "x\n\n<|endoftext|>\n é", "<|endof <|endoftext|"]))
    library = Tokenizer.from_str(read_tokenizer())
    got = defaultdict(dict)
    for r in pack_documents(frame(spark, rows), read_tokenizer()).collect():
        got[r.doc_id][r.start] = r.ids
    ids = {i: b"".join(p for _, p in sorted(d.items())) for i, d in got.items()}
    assert ids == {i: np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in rows}


def test_pieces_are_the_library_s_and_cover_the_text(spark):
    rows = invented()
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(t or "")
    for r in encode_pieces(frame(spark, rows), read_model()).collect():
        text = next(t for t in texts[r.doc_id] if library.encode(t) == r.ids)
        raw = text.encode()
        assert r.decoded == library.decode(r.ids)
        assert b"".join(raw[a:b] for a, b in zip(r.starts, r.ends)) == raw
        assert all(library.is_byte(p) or raw[a:b].decode().replace(" ", "▁") == library.id_to_piece(p) for p, a, b in zip(r.ids[1:], r.starts[1:], r.ends[1:]))


def test_character_map_takes_the_longest_prefix():
    # A double array made by hand for the test: "a" becomes "x", "ab" becomes "yz".
    units = [0] * 512
    units[0] = 256 << 10  # children of the root at 256 ^ byte
    units[256 ^ ord("a")] = ord("a") | 1 << 8 | (128 << 10)
    at = (256 ^ ord("a")) ^ 128
    units[at] = 1 << 31 | 0
    units[at ^ ord("b")] = ord("b") | 1 << 8 | (1 << 10)
    units[at ^ ord("b") ^ 1] = 1 << 31 | 2
    blob = np.array(units, "<u4").tobytes()
    found = CharacterMap(len(blob).to_bytes(4, "little") + blob + b"x\0yz\0")
    assert found.longest(b"abc", 0) == (2, b"yz") and found.longest(b"cac", 1) == (1, b"x") and found.longest(b"b", 0) is None
    encoder = PieceEncoder(read_model())
    encoder.map, encoder.simple = found, False
    text = b"c ab a"
    ids, starts, ends = encoder.encode_one(text)
    assert ids.tolist() == encoder.library.encode("c yz x") and b"".join(text[a:b] for a, b in zip(starts, ends)).replace(b"abab", b"ab") == text


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "ei", "ß"], "cc": ["ção", "eu", "nh", "os"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(25))
    rows = [(i, text(lang), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame([*rows, (None, None, None), (1, None, "aa")], "doc_id long, text string, lang string")
    filters = learn_languages(docs.where("doc_id < 40"))
    asked = spark.createDataFrame([*rows[120:], (1, None, "und"), (2, "", "und"), (3, "12 - 3!", "und"), (None, rows[0][1], "aa")], docs.schema)
    found = predict_languages(asked, filters, "lang").collect()
    assert all(r.doc_id == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 64
    assert {r.lang_pred for r in predict_languages(asked, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    harmless, bad = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["vilebad", "nastier", "grobmist"]  # made up for the test
    rows = []
    for i in range(400):
        words = rng.choices(harmless, k=rng.randint(5, 200))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs, labels = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, None)], "doc_id long, text string"), spark.createDataFrame([(i, y) for i, _, y in rows] + [(3, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(labelled_sample(docs, labels.where("doc_id < 300")))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, lexicon).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.95 and scores[900] < 0.5
    assert all(0 <= s <= 1 for s in scores.values())
    assert score_toxicity(docs, learn_lexicon(labelled_sample(docs, labels.limit(0)))).count() == 402


def test_lexicon_folds_letters_and_spares_phrases():
    lexicon = Lexicon({"trash ": 2.0, "stupi": 1.0}, exceptions=("trash can",))
    match = lexicon.automaton()
    assert density("TR4SH", match) > 0 and density("that stuрid one", match) > 0  # the p is Cyrillic
    assert density("the trash can", match) == 0 and density("trashy, unstupid", match) == 0 and density("", match) == 0
    assert density("trash", match) > density("trash" + " and so on" * 50, match)


def test_licence_names_against_a_plain_search(spark):
    rng = random.Random(7)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "gnu", "x", "é", "9"]
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)] + invented(rows=5)
    expected = Counter()
    for i, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for name, label in NAMES.items() for k in range(len(found)) if found[k : k + len(name.split())] == name.split()]
        spots = [k for k, _ in places]
        expected[i, len(found), len(places), min(spots, default=None), max(spots, default=None), ",".join(sorted({x for _, x in places}))] += 1
    got = scan_licences(frame(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)
    notice = scan_licences(frame(spark, [(1, "Licensed under CC BY-NC 4.0.")])).first()
    assert (notice.labels, notice.base_labels, notice.first_word) == ("cc-by-nc", "", None)


def test_main_text_of_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script><style>p{}</style></head><body class="page ad-free">
    <header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice"><div>We use</div> cookies</div>
    <main><article><header><h1>A &amp; B</h1></header><p>First&nbsp;
      line <b>bold<p>Short.<!-- <p>no --></p><div class="advert">Buy</div><ul><li>one</li><li>two</li></ul><form>Mail <input></form><p>Last &lt;b&gt;</article></main>
    <section id="comments"><p>A reader's comment that is quite long</p></section><aside>More</aside><footer>&copy; Us</footer></body>"""
    text = "A & B\nFirst line bold\nShort.\none\ntwo\nLast <b>"
    assert main_text(page) == text
    assert main_text("<nav>only") == "" and main_text("plain words") == "plain words" and main_text("<p>cut off <b") == "cut off" and main_text("1 < 2") == "1 < 2"
    rows = [(1, "u", page, "x"), (None, None, None, "x"), (1, "u", "", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "u", text), (None, None, ""), (1, "u", "")]


# An invented sentence, long enough to weigh more than a menu.
SENTENCE = "A long paragraph of the article, with enough words in it to weigh more than any menu on the page."


def test_class_words_do_not_drop_the_article():
    text = f"<h1>T</h1><p>{SENTENCE}</p><p>Bye.</p>"
    expected = f"T\n{SENTENCE}\nBye."
    for wrapper in ('div class="content has-sidebar"', 'div class="post no-comments"', 'div class="sidebar-right page"', 'form id="f"'):
        assert main_text(f'<body><{wrapper}><article>{text}</article><div class="share">Send</div></{wrapper.split()[0]}>') == expected
        assert main_text(f"<body><{wrapper}>{text}</{wrapper.split()[0]}>") == expected
    comments = '<div class="comments"><p>I think so too</p><p>So do I</p></div>'
    assert main_text(f"<body><div>{text}</div>{comments}") == expected


def test_long_notices_and_comments_go():
    # Made-up notices, adverts and comments, each longer than any paragraph of the article.
    long = " ".join([SENTENCE] * 2)
    text, expected = f"<h1>T</h1><p>{SENTENCE}</p><p>{SENTENCE}</p>", f"T\n{SENTENCE}\n{SENTENCE}"
    notice, comments = f'<div class="cookie-notice"><p>{long}</p></div>', f'<ol class="commentlist"><li>{long}</li></ol>'
    for article in (f"<div>{text}</div>", f"<article>{text}</article>"):
        assert main_text(f"<body>{notice}{article}</body>") == main_text(f"<body>{article}{comments}</body>") == expected
    for extra in (f"<form><p>{long}</p></form>", f'<div class="advert">{long}</div>', f'<section id="comments"><p>{long}</p></section>'):
        assert main_text(f"<body><article>{text}{extra}</article></body>") == expected
    assert main_text(f"<body><div>{text}</div><div><ul><li>one</li><li>two</li></ul></div><ul><li><a href='/'>Home</a></li></ul></body>") == f"{expected}\none\ntwo"


def test_article_ends_where_the_text_surges_and_dives():
    menu = '<div class="top-links">Home | News</div><div class="more"><a href="/s">Sport and other things</a></div>'
    readers = "<div class='talk'><p>Nice one</p><p>Me too</p><p>Thanks</p><p>Cheers</p></div>"
    page = f"<body>{menu}<div><h1>T</h1><p>{SENTENCE}</p><p>Yes.</p><p>No.</p><p>Yes.</p><p>No.</p><p>{SENTENCE}</p><p>Bye.</p></div>{readers}"
    assert main_text(page) == f"T\n{SENTENCE}\nYes.\nNo.\nYes.\nNo.\n{SENTENCE}\nBye."


def test_drawings_and_formulas_take_no_text_along():
    assert main_text('<p>one <svg width="1"/>two</p><p>three <svg><text>no</text></svg>four</p>') == "one two\nthree four"
    assert main_text("<p>one</p><canvas><p>two</p><object data='x'><p>three</p><canvas>no</canvas>") == "one\ntwo\nthree"
    assert main_text("<p>So <math><mi>a</mi><mo>=</mo><mi>b</mi></math>.</p>") == "So a=b."
    assert main_text("<p>one</p><script>never ended <p>two</p>") == "one"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for found in (pack_documents(none, read_tokenizer()), encode_pieces(none, read_model()), scan_licences(none)):
        assert not found.collect()
