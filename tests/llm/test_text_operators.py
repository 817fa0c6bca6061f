"""Operators on texts against brute force, exact round trips and planted cases, with odd rows among them."""

from __future__ import annotations

import collections
import glob
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import language_model
from kerbside.llm.chat import conversation_digests, escape, format_turns, text_parts, unescape
from kerbside.llm.decontamination import find_leaks
from kerbside.llm.language_model import FALSE_HITS, score_texts
from kerbside.llm.near_duplicates import near_duplicate_groups
from kerbside.llm.packing import pack_documents
from kerbside.llm.pages import extract_text, main_text
from kerbside.llm.sharding import assign_shards
from kerbside.llm.token_counts import count_tokens
from kerbside.llm.tokenizer import PieceEncoder, read_vocabulary
from kerbside.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, source string, score string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghij") for _ in range(5)) for _ in range(600)]
ODD = [None, "", " \n\t", "one", "one", "two words", "<|endoftext|> a  b\n \nc", "long " * 30_000]


def prose(n: int) -> list[str]:
    return [RANDOM.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, prose, a chain of edited copies, exact copies and a passage that many texts share."""
    shared, base = prose(60), prose(80)
    made = [*ODD, *(" ".join(prose(40)) for _ in range(30)), *(" ".join(shared + prose(30)) for _ in range(15))]
    for _ in range(25):
        base = list(base)
        base[RANDOM.randrange(len(base))] = RANDOM.choice(WORDS)
        made += [" ".join(base), " ".join(base).upper()]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, f"source{k % 3}" if k % 5 else None, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicate_groups_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_duplicate_groups(docs, words=2).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(found[k].kept == (group[k] == k) for k in found)
    assert near_duplicate_groups(empty).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [256_000_000, 1])
def test_scores_use_exact_word_counts(docs, texts, broadcast_bytes):
    counts = collections.Counter()
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    for k, own in enumerate(tokens):
        counts.update(own if k % 4 else ())
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") % 4 == 0, broadcast_bytes=broadcast_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.score <= 0
    copies = [r for r in rows if r.held_out and r.doc_id > len(ODD) + 45]
    assert sum(r.score for r in copies) > sum(r.base_score for r in copies)


def test_scores_equal_a_full_count_of_word_pairs(docs, texts):
    """Levels keep the power of two below a pair's count; few pairs are hit by chance."""
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    words, pairs = collections.Counter(), collections.Counter()
    for k, own in enumerate(tokens):
        if k % 4:
            words.update(own)
            pairs.update(zip([None, *own], own))
    total, distinct, rate = sum(words.values()), len(words), FALSE_HITS

    def score(own):
        out = 0
        for before, word in zip([None, *own], own):
            alone, share = (words[word] + 1) / (total + distinct + 1), 2 ** (pairs[before, word].bit_length() - 1) if pairs[before, word] else 0
            out += math.log10(0.2 * share / max(words[before] * (1 + rate) + rate * distinct, 1) + 0.8 * alone if words[before] else alone)
        return out

    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 0).collect()}
    close = [abs(found[k] - score(own)) < 1e-6 * len(own) for k, own in enumerate(tokens)]
    assert sum(close) > 0.9 * len(close)


def test_scores_of_many_batches_store_nothing(docs, monkeypatch, scratch):
    """However many parts the model and the texts take, texts are moved once and not written back."""
    whole = sorted(score_texts(docs, F.col("doc_id") % 4 == 0).collect())
    monkeypatch.setattr(language_model, "SEGMENT_TEXT", 20_000)
    monkeypatch.setattr(language_model, "BATCH_TEXT", 5_000)
    before = set(glob.glob(f"{scratch}/checkpoints/*/rdd-*"))
    parts = sorted(score_texts(docs, F.col("doc_id") % 4 == 0, broadcast_bytes=1).collect())
    assert not set(glob.glob(f"{scratch}/checkpoints/*/rdd-*")) - before
    assert [r[:5] for r in parts] == [r[:5] for r in whole]
    assert [r.base_score for r in parts] == pytest.approx([r.base_score for r in whole])
    assert sum(abs(a.score - b.score) < 1e-6 * a.n_tokens for a, b in zip(parts, whole)) > 0.9 * len(whole)


def test_scores_of_nothing(empty):
    assert score_texts(empty, F.lit(False)).collect() == []


def test_token_counts_come_from_the_cache_the_second_time(docs, texts, scratch):
    cache = f"{scratch}/token-cache"
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for _ in range(2):
        found = {r.doc_id: r for r in count_tokens(docs, vocabulary("byte_bpe_50k.json"), cache).collect()}
        for k, text in enumerate(texts):
            assert found[k].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            assert found[k].n_bytes == len((text or "").encode())
    assert docs.sparkSession.read.parquet(cache).count() == len({text or "" for text in texts})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch, name):
    encoder, tokenizer, asked = PieceEncoder(read_vocabulary(vocabulary(name)), limit=100), Tokenizer.from_file(vocabulary(name)), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    text = "so " + " ".join(word + tail for word in WORDS[:50] for tail in ("", ".", ",", "!?", ";***"))
    # Made up for the test: marks, special strings, letters that change and white space inside pieces.
    odd = "a|b | x<|endoftext|>. <|endoftext|>, \u0130. e\u0301. \u00e9. it's, 's. 12. a.\nb. ... ,"
    for texts in ([text], [odd, None, "", text], [" ".join(WORDS)], [text, odd + "  b.", "."]):
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids.tolist() for ids in encoder.ids(pa.array(texts, pa.string()))] == expected
        if texts == [text]:
            assert sum(part.count(WORDS[0]) for part in asked) == 1
    assert list(encoder.ids(pa.array([], pa.string()))) == []


def test_packing_holds_each_id_once(docs, texts, empty):
    path, size = vocabulary("word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    ids = {k: np.append(tokenizer.encode(text or "", add_special_tokens=False).ids, 1).astype("<u4") for k, text in enumerate(texts)}
    sequences, covered = collections.defaultdict(list), collections.Counter()
    for row in pack_documents(docs, path, 1, size, with_ids=True).collect():
        assert row.ids == ids[row.doc_id][row.start : row.start + row.length].tobytes()
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.doc_tokens == len(ids[row.doc_id])
        covered.update((row.doc_id, k) for k in range(row.start, row.start + row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert len(covered) == sum(map(len, ids.values())) and set(covered.values()) == {1}
    for pieces in map(sorted, sequences.values()):
        assert pieces[0][0] == 0 and sum(pieces[-1]) <= size
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
    assert len(covered) / size > 0.98 * (len(sequences) - 3)
    assert pack_documents(empty, path, 1).collect() == []


def test_shards_hold_the_mixture(docs, texts, empty):
    rows = assign_shards(docs, 4).join(docs.select("doc_id", "source"), "doc_id").collect()
    shards = collections.defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.slot)
        assert row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    for source in {row.source for row in rows}:
        counts = [sum(row.source == source and row.shard == shard for row in rows) for shard in range(4)]
        assert max(counts) - min(counts) <= 2
    assert assign_shards(empty, 4).collect() == []


def test_chat_reads_back_exactly(spark):
    # Made-up turns that imitate control strings.
    said = [(1, 0, "user", r"\<|end|> <"), (1, 1, "assistant", "<|turn|>user\\"), (1, 2, None, None), (2, 0, "assistant", ""), (2, 1, "assistant", "é\n")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_turns(text_parts(turns))).collect()}
    for conversation in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in said if c == conversation]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[conversation].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conversation].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[conversation].loss_chars == len(learned)
    assert all(unescape(escape(text or "")) == (text or "") for *_, text in said)


def test_chat_attachments(spark):
    parts = "array(named_struct('kind', 'text', 'text', 'see ', 'reference', null, 'width', null, 'height', null, 'seconds', null, 'pages', null), " \
            "named_struct('kind', 'image', 'text', null, 'reference', 'a.png', 'width', 57, 'height', 28, 'seconds', null, 'pages', null))"
    row = format_turns(spark.range(1).selectExpr("'assistant' role", f"{parts} parts")).first()
    assert row.formatted == "<|turn|>assistant<|text|>see <|image|><|end|>"
    assert [(a.reference, a.tokens, row.formatted[a.start :][:9]) for a in row.attachments] == [("a.png", 3, "<|image|>")]
    assert [row.formatted[s.start :][: s.length] for s in row.loss] == ["see "]


def test_leaks_survive_replaced_words(spark, docs, empty):
    item = prose(30)
    replaced = [*item[:9], "other", *item[10:20], "word", *item[21:]]
    rows = [(1, " ".join(prose(50) + replaced + prose(50))), (2, " ".join(prose(200))), (3, " ".join(item[:9] + prose(40))), (4, "Short item!"), (5, None),
            (6, "a short item here")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "short item"), (9, None), (10, "")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start, r.length, r.same_words) for r in found} == {(1, 7, 50, 30, 28), (4, 8, 0, 2, 2)}
    assert find_leaks(docs, benchmark.limit(0)).collect() == find_leaks(empty, benchmark).collect() == []


def test_leaks_are_found_wherever_the_replaced_words_lie(spark):
    items, rows = [], []
    for k in range(300):
        item = prose(15 + k % 16)
        copy, replaced = list(item), len(item) // (5 + k % 6)
        for at in RANDOM.sample(range(len(item)), replaced):
            copy[at] = "replaced"
        items.append((k, " ".join(item)))
        rows.append((k, " ".join(prose(40) + copy + prose(40))))
    evenly = prose(20)
    items.append((300, " ".join(evenly)))
    rows.append((300, " ".join("replaced" if k in (5, 10, 15) else word for k, word in enumerate(evenly))))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(301)]
    assert all(r.length >= 12 and r.same_words >= 0.8 * r.length for r in found)


def test_short_items_leak_as_whole_runs_of_words(spark):
    benchmark = spark.createDataFrame([(1, "Who built the old harbour wall?"), (2, "Who built it?")], "item_id long, text string")
    rows = [(1, "Quiz: who built the old harbour wall? Who built it? Who built the old harbour wall?"), (2, "who built the new harbour wall"), (3, "who built it")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start, r.length, r.same_words) for r in found} == {(1, 1, 1, 6, 6), (3, 2, 0, 3, 3)} and len(found) == 2


def test_toxicity_is_learned_from_words_in_context(spark, empty):
    rows, labels = [], []
    for k in range(600):
        words, toxic = prose(60), int(k % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(RANDOM.randrange(60), RANDOM.choice(["nastyword", "vileword"]))  # made-up insults
        rows.append((k, " ".join(words), None, "clash"))
        labels.append((k, toxic))
    docs = spark.createDataFrame([*rows, (600, None, None, None)], DOCS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert [found[k].predicted for k in range(600)] == [int(k % 6 == 0) for k in range(600)]
    assert found[600].predicted == 0 and len(found[6].evidence) == 15
    assert score_toxicity(docs, labels.limit(0)).where("score <> 0").count() == 0
    assert score_toxicity(empty, labels).collect() == []


def test_page_text_without_what_surrounds_it(spark):
    marked = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three"
              "<p><b>Four</b></p><div class='comments'>Nice!</div></article><footer>F</footer>")
    rows = [(1, "http://a.example/1", marked), (2, "http://a.example/2", None), (3, None, "plain &lt;text")]
    rows += [(10 + k, f"http://b.example/{k}", f"<body><div>Read more of us</div><div><p>Story {k}</div><script>x='<p>'</script>") for k in range(4)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\nOne two three\nFour"
    assert (found[2], found[3]) == ("", "plain <text")
    assert [found[10 + k] for k in range(4)] == [f"Story {k}" for k in range(4)]


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><h1>Title</h1><p>Story</article></div>",
    "<form id='aspnetForm'><div>Title</div><div>Story</div></form><p>(c)</p>",
    "<form><nav>Menu</nav><main><h1>Title</h1><p>Story</p></main></form>",
    "<div class='widget'><article><h1>Title</h1>Story</article></div>",
    "<article><header class='entry-header'><h1>Title</h1></header><p>Story</p><form>Sign up</form></article><aside><article>Another story</article></aside>",
    "<article><div class='post-header'>Title</div><p>Story</p><div class='comments'><article>Nice!</article></div></article>",
    "<div class='site-header'>Site</div><div>Title</div><div>Story</div><form>Search</form>",
])
def test_wrappers_and_headers_do_not_hide_the_text(page):
    assert main_text(f"<html><body>{page}</body></html>", set()) == "Title\nStory"


@pytest.mark.parametrize("page, text", [
    ("<p title=it's>We don't know.</p>", "We don't know."),
    ('<div class="a""><p>One</p></div>', "One"),
    ("<p data-class='ad'>One<p class='advert'>Buy<p>Two", "One\nTwo"),
    ("<ul><li>One<li class='share'>Share<li>Two</ul>", "One\nTwo"),
    ("<table><tr><td class='sidebar'>Links<td>One<tr><td>Two</table>Three", "One\nTwo\nThree"),
    ("<table><tr><td class='sidebar'><table><tr><td>Links</table></td><td>One</td></tr></table>", "One"),
    ("<p class='ad'>Buy<div>One</div>", "One"),
    ("<article>Teaser</article><p>A much longer story</p>", "A much longer story"),
    ("<a href='x>y'>One</a> > two <", "One > two <"),
    ("<p>One</p><!-- a > b", "One"),
    ("One <!-- two", "One"),
    ("<b " * 50_000, "<b " * 49_999 + "<b"),
])
def test_markup_as_browsers_read_it(page, text):
    assert main_text(page, set()) == text


def test_editions_of_one_article_stay_whole(spark):
    """All of a host's pages repeat a story, pages are very long or repeated, and columns clash with the result's."""
    rows = [(k, f"http://a.example/{k}", f"<article><h1>Headline</h1><p>The whole story</p><p>Edition {k}</p></article>", "x") for k in range(12)]
    long = "<p>word</p>" * 100_000
    rows += [(20, "http://b.example/", long, "x"), (21, "http://a.example/1", "<p>", "x"), (21, "http://a.example/1", "<p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text) for r in extract_text(pages).collect()]
    assert sorted(found)[:12] == [(k, f"Headline\nThe whole story\nEdition {k}") for k in range(12)]
    assert sorted(found)[12:] == [(20, "\n".join(["word"] * 100_000)), (21, ""), (21, "")]
    assert extract_text(pages.limit(0)).collect() == []


def test_differing_pages_keep_the_template_of_the_others(spark):
    pages = [f"<div>Our shop</div><div>Story {k}</div>" for k in range(8)]
    pages += [f"<div class='top{k}'>Our forum</div><p>Thread {k}</p>" for k in range(4)]
    pages += ["<div>Not found</div>", "<div>Our shop</div><div>Our shop</div><div>Twice</div>"]
    rows = [(k, f"http://a.example/{k}", f"<body>{page}</body>") for k, page in enumerate(pages)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(14)] == [*(f"Story {k}" for k in range(8)), *(f"Thread {k}" for k in range(4)), "Not found", "Twice"]


def test_template_text_inside_articles_goes(spark):
    rows = [(k, f"http://a.example/{k}", f"<article><h1>Title {k}</h1><p>Story {k}</p><p>{'A quote' if k < 5 else f'Line {k}'}</p><div>Read us daily</div></article>") for k in range(12)]
    rows += [(20 + k, f"http://b.example/{k}", f"<article><p>A copied story</p><p>Edit {k}</p></article>") for k in range(4)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title 1\nStory 1\nA quote"
    assert all("Read us daily" not in text for text in found.values())
    assert [found[20 + k] for k in range(4)] == [f"A copied story\nEdit {k}" for k in range(4)]
