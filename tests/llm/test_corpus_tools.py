"""Each corpus tool against a plain version of itself, on rows made up for the test.

The shared rows hold nulls in every column, empty and long texts, ties, repeated
rows, and columns whose names a tool might use itself.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import (
    codec, license_scan, main_text, near_duplicates, packing, quality_classifier, quality_rules, repeated_text,
    source_mix, vector_duplicates)
from meterline.llm.tokens import TextEncoder, piece_starts, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, ids int"
rng = random.Random(5)


def prose(words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(words))


def made_up_texts() -> dict[int, str | None]:
    shared = [prose(60), prose(25), prose(40)]
    texts: dict[int, str | None] = {k: f"{prose(rng.randint(0, 80))} {rng.choice(shared)}\n{prose(rng.randint(5, 60))}"
                                    for k in range(60)}
    texts |= {60: None, 61: "", 62: "one", 63: prose(9000), 64: "ab" * 400, 65: " \n\t ", 66: texts[3], 67: texts[3],
              68: texts[4] + " end", 69: "This text is under the MIT License. " + prose(30), 70: "x" * 199,
              72: "before <|endoftext|> after<|endoftext|>", 71: "Apache License, Version 2.0; cc-by-nc; CC BY NC " + prose(12)}
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "en", "fr"][k % 3], [None, "a", "b", "c"][k % 4 if k < 40 else 1], None if k % 5 else len(t or ""),
             k, "column", None) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, bytes]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    return {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
            for k, t in texts.items()}


def test_encoder_equals_the_tokenizer_on_any_mix_of_signs():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    encoder = TextEncoder(tokenizer_file(), remembered=50)
    signs = ["a", " the", "É", " ", "  ", "\n", ".", ",", "'s", "-", "***", "1", "\t", "\x1c", "Ω", "_", "²", "\xa0",
             "\r\n", "的", "<|endoftext|>", "Zug"]
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_keep_their_own_ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    encoder = TextEncoder(tokenizer_file(), remembered=50)
    signs = ["a", " the", "é", " ", "\n", ".", "$", "'", "'re", "×", "12", "\u2003", "\u3000", "あ", "<|endoftext|>"]
    for _ in range(100):
        texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 6))) for _ in range(30)]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)]
        assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_are_cut_from_the_signs_beside_them():
    """So that a word is encoded once, whatever stands around it."""
    text = "Call (über) don't $$alpha%%\n\nx-1".encode()
    starts = piece_starts(text, np.array([len(text)]), []).tolist()
    assert [text[a:b].decode() for a, b in zip(starts, [*starts[1:], len(text)])] == [
        "Call", " (über", ")", " don", "'t", " $$", "alpha", "%%", "\n", "\n", "x", "-", "1"]


def test_token_segments_read_back_every_document_in_order(docs, ids, monkeypatch):
    rows = codec.read_token_segments(codec.write_token_segments(docs, tokenizer_file())).collect()
    start = 0
    for row in sorted(rows, key=lambda r: r.doc_id):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids[row.doc_id]) // 4, ids[row.doc_id])
        start += row.n_tokens
    assert len(rows) == len(ids)


def test_blocks_decode_from_any_checkpoint_and_notice_damage():
    tokens = np.random.default_rng(1).zipf(1.4, 1_200_001) % 50_000
    table = codec.FrequencyTable.from_bytes(codec.FrequencyTable.of(tokens).to_bytes())
    block = codec.encode_block(tokens.astype(np.uint32), table)
    assert len(block.words) < 2 * len(tokens)
    assert (codec.decode_block(block, table, table.slots()) == tokens).all()
    step = codec.LANES * codec.CHECKPOINT_STEPS
    assert (codec.decode_block(block, table, table.slots(), 1, 1) == tokens[step:2 * step]).all()
    with pytest.raises(ValueError, match="checksum"):
        codec.decode_block(block._replace(checksum=block.checksum ^ 1), table, table.slots())


def test_packing_places_every_token_once_without_gaps(docs, ids):
    rows = packing.pack_documents(docs, tokenizer_file(), 256).collect()
    found: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        piece = ids[r.doc_id][4 * r.start:4 * (r.start + r.length)]
        assert zlib.crc32(piece) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, pieces in found.items():
        pieces.sort()
        assert [p[1] for p in pieces] == [0, *np.cumsum([p[2] for p in pieces])[:-1]]
        assert sum(p[2] for p in pieces) == len(ids[doc]) // 4 and all(p[2] == 256 for p in pieces[1:])
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [0, *np.cumsum([p[1] for p in places])[:-1]] and sum(places[-1]) <= 256
    assert len(found) == len(ids)


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    for _ in range(200):
        lengths = sorted((rng.randint(1, 50) for _ in range(rng.randint(1, 80))), reverse=True)
        room: list[int] = []
        for length in lengths:
            fits = [k for k, left in enumerate(room) if left >= length]
            if fits:
                room[min(fits, key=lambda k: room[k])] -= length
            else:
                room.append(50 - length)
        runs = packing.plan_sequences({n: lengths.count(n) for n in set(lengths)}, 50)
        assert len({r.sequence + k // r.each for r in runs for k in range(r.end - r.rank)}) == len(room)


def brute_force_repeats(texts):
    seen: dict[bytes, list] = {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for k, b in data.items():
        for i in range(len(b) - repeated_text.SPAN + 1):
            seen.setdefault(b[i:i + repeated_text.SPAN], []).append((k, i))
    cut = {k: bytearray(len(b)) for k, b in data.items()}
    for places in seen.values():
        for k, i in places if len(places) > 1 else ():
            cut[k][i:i + repeated_text.SPAN] = b"\1" * repeated_text.SPAN
    return {k: bytes(x for x, gone in zip(b, cut[k]) if not gone) for k, b in data.items()}


@pytest.mark.parametrize("in_task", [1, 1 << 23])
def test_repeated_text_equals_brute_force(docs, texts, monkeypatch, in_task):
    monkeypatch.setattr(repeated_text, "BYTES_IN_TASK", in_task)
    expected = brute_force_repeats(texts)
    rows = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert all(r.n_bytes - sum(c["end"] - c["first"] for c in r.removed) == len(r.kept) for r in rows)
    kept = repeated_text.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {k: b.decode("utf-8", "ignore") for k, b in expected.items()}


def test_suffix_ranks_follow_the_order_of_200_bytes():
    data = bytes(rng.choice(b"ab") for _ in range(300)) * 3 + b"-" * 500 + bytes(rng.randrange(256) for _ in range(400))
    ranks = repeated_text.suffix_ranks(np.frombuffer(data, np.uint8))
    strings = {data[k:k + repeated_text.SPAN]: ranks[k] for k in range(len(data) - repeated_text.SPAN + 1)}
    assert all(ranks[k] == strings[data[k:k + repeated_text.SPAN]] for k in range(len(data) - repeated_text.SPAN + 1))
    ordered = [strings[s] for s in sorted(strings)]
    assert all(a < b for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("in_task", [1, 1 << 23])
def test_repeats_in_long_runs_beside_clashing_columns(spark, monkeypatch, in_task):
    monkeypatch.setattr(repeated_text, "BYTES_IN_TASK", in_task)
    sign = lambda: chr(rng.randrange(97, 123))
    noise = ["".join(sign() for _ in range(600)) for _ in range(4)]
    texts = {1: "-" * 3000, 2: noise[0] + "-" * 199 + noise[1], 3: noise[0][100:299] + noise[2], 4: noise[1][100:300] + noise[3],
             5: noise[2][:250] + "-" * 201, 6: "ab" * 400 + noise[0][:150], 7: "-" * 200 + noise[3][-220:]}
    docs = spark.createDataFrame([(k, t, "own", 7) for k, t in texts.items()], "doc_id long, text string, _doc_key string, _Ranges int")
    rows = repeated_text.drop_repeats(docs).collect()
    assert {r.doc_id: r.text.encode() for r in rows} == brute_force_repeats(texts)
    assert {(r["_doc_key"], r["_Ranges"]) for r in rows} == {("own", 7)}


@pytest.mark.parametrize("pairs_a_row", [near_duplicates.PAIRS_A_ROW, -1000])
def test_near_duplicates_equal_brute_force(docs, texts, monkeypatch, pairs_a_row):
    monkeypatch.setattr(near_duplicates, "PAIRS_A_ROW", pairs_a_row)  # below zero, every cluster is split by bucket
    runs = {k: set(near_duplicates.word_runs(t).tolist()) for k, t in texts.items()}
    links = {k: [j for j in runs if j != k and runs[j] and len(runs[k] & runs[j]) >= 0.8 * len(runs[k] | runs[j])]
             for k in runs}
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r.n_links for k, r in rows.items()} == {k: len(v) for k, v in links.items()}
    assert all(rows[k].class_id == rows[j].class_id <= k for k, v in links.items() for j in v)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {3, 66, 67} & {r.doc_id for r in kept.collect()} == {3}


def test_many_half_alike_texts_are_compared_by_bucket(spark, monkeypatch):
    """Chains of slightly similar texts make one cluster, in which few pairs share a bucket."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    gen = np.random.default_rng(4)
    common = " ".join(f"c{k}" for k in range(60))
    texts = {k: f"{common} " + " ".join(f"w{w}" for w in gen.integers(0, 10**6, 50)) for k in range(600)}
    texts |= {600 + k: texts[k] + " more" for k in range(0, 600, 7)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    classes = near_duplicates.sketches(docs).withColumnRenamed("doc_id", "first_id")
    groups = near_duplicates.comparison_groups(classes).select(F.inline("groups"))
    assert groups.where(F.col("band") != near_duplicates.WHOLE).count() > 0
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert rows == {k: (k % 600, int(k >= 600 or k % 7 == 0)) for k in texts}


def test_pruning_keeps_every_pair_that_can_still_reach_the_threshold():
    similarity = near_duplicates.Similarity()
    assert near_duplicates.least_agreements(12, similarity) < 0.8 * 12
    assert near_duplicates.least_agreements(168, similarity) > 0.5 * 168


def test_vector_links_equal_brute_force(spark):
    gen = np.random.default_rng(2)
    base = gen.normal(size=(30, 24))
    rows = [(k, (base[k % 30] + gen.normal(size=24) * 0.02).tolist(), k % 2) for k in range(200)]
    rows += [(300 + k, base[0].tolist(), 0) for k in range(5)]
    rows += [(400, None, 0), (401, [0.0] * 24, 0), (402, [None] + [1.0] * 23, 0), (403, [float("nan")] * 24, 0),
             (404, base[0].tolist(), None), (405, [], 0), (406, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {k: (np.array(v), label) for k, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {k: 0 for k, *_ in rows}
    for k, (a, one) in good.items():
        links[k] = sum(one == other and j != k and len(a) == len(b)
                       and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93 for j, (b, other) in good.items())
    found = {r.vec_id: r for r in vector_duplicates.vector_duplicates(table).collect()}
    assert {k: r.n_links for k, r in found.items()} == links
    assert all(r.kept == (r.component_id == k) for k, r in found.items()) and found[304].component_id == 0


def test_mix_reaches_the_targets_and_repeats_exactly(docs, texts):
    sized = docs.select("doc_id", "source", source_mix.word_count(docs["text"]).alias("size"))
    rows = source_mix.plan_mix(sized).collect()
    words = {k: len(re.findall(source_mix.WORD, t or "")) for k, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == words and all(r.taken <= 2 * r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(words.values()))
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert sum(r.taken for r in rows if r.source == source) == round(target)
    assert sorted(rows) == sorted(source_mix.plan_mix(sized.repartition(5)).collect())
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(source_mix.WORD, r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_licence_phrases_equal_a_plain_search(docs, texts):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = set()
    for k, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(small))
        expected |= {(k, label, i) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                     if words[i:i + len(phrase.split())] == phrase.split()}
    found = license_scan.find_notices(docs).collect()
    assert {(r.doc_id, r.label, r.first_word) for r in found if r.exact} == expected and len(expected) == 4


def test_edited_licence_notice_is_found(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "bsd")
    edited = f"{prose(20)} {notice.replace('modification', 'any modification')} {prose(20)}"
    found = license_scan.find_notices(spark.createDataFrame([(1, edited), (2, prose(50))], "doc_id long, text string"))
    assert [(r.doc_id, r.label, r.first_word) for r in found.collect()] == [(1, "bsd", 20)]


def test_notice_with_long_insertions_is_found(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "mit")
    edited = notice.replace("any person", "any person or legal entity worldwide today")
    start, end = notice.split(" to any person ")
    texts = [f"{prose(20)} {edited} {prose(20)}", f"{edited} {edited}", f"{end} {prose(9)} {start}",
             f"{start} {prose(60)} {end}", f"{start} of charge to any {prose(9)} {end}"]  # made up
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    words = len(edited.split())
    rows = sorted((r.doc_id, r.label, r.first_word, r.last_word, round(r.coverage, 2)) for r in found.collect())
    assert rows[:3] == [(0, "mit", 20, 19 + words, 0.89), (1, "mit", 0, words - 1, 0.89),
                        (1, "mit", words, 2 * words - 1, 0.89)]
    assert [r[0] for r in rows[3:]] == [4]


def test_quality_measures_equal_a_plain_count(docs, texts):
    for r in quality_rules.measure_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 900 else ()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        r.doc_id for r in quality_rules.measure_documents(docs).where("kept").collect())


def test_junk_is_rejected_and_prose_kept():
    rejected = lambda text: [r.name for r in quality_rules.RULES if r.rejects(quality_rules.TextMeasures(text))]
    text = prose(120)
    assert not rejected(text) and not rejected("\n".join(prose(9) for _ in range(12)))
    assert "mostly_capitals" in rejected(text.upper()) and "many_symbols" in rejected(text.replace(" ", "*** "))
    assert "stutters" in rejected(" ".join(w for w in text.split() for _ in range(3)))


def test_main_text_keeps_the_article_only():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <div class="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></ul></nav>
      <article><h1>A &amp; B</h1><script>var t="</p>";</script><p>First  <b>par</b>agraph<br>goes on.<p>Second &lt;one&gt;.
      <div class="ad">Buy!</div></p><form><button>Send</button></form></article>
      <section id="comments"><p>Great read</p></section><footer>&copy; me</footer></body></html>"""  # made up
    assert main_text.main_text(page) == "A & B First paragraph goes on. Second <one>."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p><a href='/'>x</a>") == ""


def test_formulas_stay_in_their_sentences():
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
               "<annotation encoding='application/x-tex'>E=mc^2</annotation>"
               "<annotation-xml><apply><eq/><ci>E</ci></apply><p>note</p></annotation-xml></semantics></math>")
    reader = main_text.PageReader()
    reader.feed(f"<article><p>Here {formula} holds.</p><p>Next.</p></article>")
    assert [b.text for b in reader.blocks] == ["Here E=mc2 holds.", "Next."]


def test_names_of_the_layout_do_not_hide_the_text():
    teasers = "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(5))
    comments = "<ol id='comments'><li><article class='comment'><p>Great read</p></article></li></ol>"  # made up
    sidebar = f"<div class='sidebar'><p>About me</p><ul>{teasers}</ul></div>"
    for tag in ("article", "main"):
        page = f"<div class='layout has-sidebar'><{tag}><h1>Title</h1><p>Short.</p></{tag}>{sidebar}{comments}</div>"
        assert main_text.main_text(page) == "Title Short."
    first, second, widget = prose(20), prose(25), prose(60)
    page = f"<div class='has-sidebar'><div><p>{first}</p><p>{second}</p></div>{sidebar}</div>"
    assert main_text.main_text(page) == f"{first} {second}"
    page = f"<article><p>{first}</p><div class='text-widget'><p>{widget}</p></div><div class='ad'>Buy!</div></article>"
    assert main_text.main_text(page) == f"{first} {widget}"


@pytest.mark.parametrize("words", [10, 40, 200])
@pytest.mark.parametrize("name", ["comments", "comment-list", "cookie-notice", "sidebar", "advert", "ad", "newsletter"])
def test_foreign_parts_are_left_out_however_long(name, words):
    article = [prose(30), prose(45)]
    text = "".join(f"<p>{p}</p>" for p in article)
    other = f"<div class='{name}'><p>{prose(words)}</p><div><p>{prose(words)}</p></div></div>"
    for page in (f"{other}<main>{text}</main>", f"<main>{text}{other}</main>", f"<main><article>{text}</article>{other}</main>",
                 f"<div class='layout'><article>{text}{other}</article></div>{other}",
                 f"<div class='ad-free {name}-page'><article>{text}</article></div>" if name != "comments" else text):
        assert main_text.main_text(f"<body>{page}</body>") == " ".join(article)


def test_foreign_names_around_all_of_the_text_are_doubted():
    text = prose(50)
    assert main_text.main_text(f"<div class='notice'><p>{text}</p></div><p>Home</p>") == text
    assert main_text.main_text(f"<div class='sponsored'><article>{text}</article></div>") == text


def test_pages_of_any_kind_and_size(spark):
    long_page = "<article>" + "".join(f"<p>{k} words</p>" for k in range(20_000)) + "</article>"
    pages = spark.createDataFrame([(1, long_page), (2, "<article>a</article>"), (2, "<article>a</article>"), (3, "<<<&#0;</p>")],
                                  "page_id long, html string")
    rows = sorted(main_text.extract_main_text(pages).collect())
    assert rows[0].text == " ".join(f"{k} words" for k in range(20_000)) and rows[1] == rows[2] and len(rows) == 4
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_unmarked_page_is_labelled_by_its_neighbours():
    links = "".join(f"<div><a href='/{k}'>Topic {k}</a></div>" for k in range(5))
    body = f"<div><p>{prose(60)}</p><p>Yes.</p><p>{prose(60)}</p></div>"
    found = main_text.main_text(f"<body>{links}{body}{links}</body>")
    assert "Yes." in found and "Topic" not in found


def test_cut_equals_the_cheapest_of_all_labellings():
    for _ in range(150):
        n = rng.randint(1, 7)
        leaning = [rng.randint(-5, 5) + 0.5 for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(0, 4)) for _ in range(rng.randint(0, 8) if n > 1 else 0)]

        def cost(side):
            return (sum(max(v, 0) if not s else max(-v, 0) for v, s in zip(leaning, side))
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        best = min(cost([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert cost(main_text.source_side(leaning, edges)) == pytest.approx(best)


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "old"), (2, "u", "<article>Hi</article>", None)],
                                  "page_id long, url string, html string, text string")
    rows = sorted(main_text.extract_main_text(pages).collect())
    assert [tuple(r) for r in rows] == [(1, None, ""), (2, "u", "Hi")]


def test_classifier_is_right_on_labels_it_has_not_seen(spark):
    corpus = [os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet") for name in ("documents", "labels")]
    docs, labels = map(spark.read.parquet, corpus)
    seen, unseen = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    rows = quality_classifier.classify_documents(docs.join(unseen, "doc_id", "left_semi").unionByName(
        docs.join(seen, "doc_id", "left_semi")), seen).join(unseen.withColumnRenamed("quality", "good"), "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([(r.quality >= 0.5) == (r.good == 1) for r in rows]) > 0.97
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in rows]) > 0.97


def test_labels_without_a_value_or_document_take_no_place(spark):
    rows = [(k, f"{'fine' if k % 2 else 'poor'} {prose(5)}", "a", "en", 40) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(k, k % 2 if k < 100 else None, None) for k in range(200)]
                                   + [(k, 1, 0) for k in range(1000, 4000)], "doc_id long, quality int, toxic int")
    found = quality_classifier.classify_documents(docs, labels, quality_classifier.CoTraining(labelled=100)).collect()
    assert len(found) == 200 and all((r.quality >= 0.5) == (r.doc_id % 2 == 1) and r.toxicity is None for r in found)


def test_views_learn_from_every_unlabelled_document(spark):
    n = 12_000
    docs = spark.range(n).selectExpr("id as doc_id", "if(id % 2 = 0, 'fine', 'poor') as text", "'a' as source",
                                     "'en' as lang", "4D as n_chars")
    features = quality_classifier.measured(docs, {"fine": 0}).selectExpr(
        "*", "if(doc_id < 1000, 1D, null) as quality", "0D as toxic")
    view = lambda size, first: quality_classifier.View(np.array([-9.0, first, *[0.0] * (size - 1)]), np.zeros(size), np.ones(size))
    text, metadata = view(8, 18.0), view(quality_classifier.METADATA_BINS + 2, 0.0)
    sums = quality_classifier.taught_sums(features, {"quality": [[text, metadata]]}, {
        ("quality", 1): metadata._replace(weights=metadata.weights * 0)}, 1, 0.98)
    _, gradient, curvature = sums["quality", 1]
    assert curvature[0, 0] == (n - 1000) / 4 and gradient[0] == pytest.approx(0)


def test_without_labels_every_document_is_kept(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_classifier.classify_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.kept and r.quality is None for r in rows)


def test_empty_tables_give_no_rows(spark, no_docs):
    empty_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        codec.read_token_segments(codec.write_token_segments(no_docs, tokenizer_file())),
        packing.pack_documents(no_docs, tokenizer_file()), repeated_text.drop_repeats(no_docs),
        near_duplicates.near_duplicates(no_docs), near_duplicates.drop_near_duplicates(no_docs),
        vector_duplicates.vector_duplicates(empty_vectors), source_mix.mix_documents(no_docs),
        license_scan.find_notices(no_docs), quality_rules.keep_good_documents(no_docs),
        quality_rules.measure_documents(no_docs), quality_classifier.classify_documents(no_docs, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_null_ids_have_defined_results(spark):
    text = prose(90)
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, None), (None, prose(50), "a")],
                                 "doc_id long, text string, source string")
    assert sorted(len(r.kept) for r in repeated_text.without_repeats(docs).collect())[:3] == [0, 0, 0]
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    assert packing.pack_documents(docs, tokenizer_file()).count() == 4
    assert source_mix.mix_documents(docs).count() >= 4
    digest = {hashlib.sha256(bytes(r.ids)).hexdigest() for r in
              codec.read_token_segments(codec.write_token_segments(docs, tokenizer_file())).collect()}
    assert len(digest) == 2


def test_rules_are_ordered_on_a_bounded_sample(spark):
    """Rules that reject more go first; the order comes from some rows only, as one task reads them."""
    seldom, often = (quality_rules.Rule(name, lambda m, k=k: m.n_words % 10 < k) for name, k in (("seldom", 1), ("often", 9)))
    docs = spark.range(5000).selectExpr("repeat('a ', int(id % 50)) text")
    assert [r.name for r in quality_rules.order_rules(docs, (seldom, often), 200)] == ["often", "seldom"]
    assert [r.name for r in quality_rules.order_rules(docs.limit(0), (seldom, often))] == ["seldom", "often"]
