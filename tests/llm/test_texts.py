"""Scans of single documents: licenses, quality, URLs, toxicity, tokens, mixing and threads."""

import hashlib
import os
import random
import re

import pytest

from consultlake.llm import mixing, toxicity
from consultlake.llm.bpe_codec import encode_documents, join_tree
from consultlake.llm.frames import WorkTables
from consultlake.llm.license_scan import EXACT_PHRASES, NOTICES, scan_licenses
from consultlake.llm.pretokens import PieceEncoder, read_spec
from consultlake.llm.quality_ledger import BASE, STANDARD, ablations, build_ledger, passes
from consultlake.llm.quotation_threads import link_quotes, thread_messages
from consultlake.llm.token_counts import count_tokens
from consultlake.llm.url_filter import RuleTrie, filter_urls

ODD = [None, "", " \n\t ", "caf\u00e9 \u65e5\u672c\u8a9e \x1c a\u2003b", "<|endoftext|> don't 12!", "x" * 3000, "a b " * 900]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")


def test_license_places_and_labels(spark):
    texts = ["MIT License, then the mit-license", "the GNU General Public License v3", "gnu general license", "CC BY-NC 4.0",
             "released under the new MIT license", "\u212a cc  by", "apache\u00e9 license", None, ""]
    rows = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(frame(spark, texts)).collect()}
    assert rows == {0: (6, 2, 0, 4, "mit", "mit"), 1: (6, 1, 1, 1, "gpl", "gpl"), 2: (3, 0, None, None, "", ""),
                    3: (5, 1, 0, 0, "cc-by", "cc-by"), 4: (6, 1, 4, 4, "mit", "mit"), 5: (3, 1, 1, 1, "cc-by", "cc-by"),
                    6: (2, 0, None, None, "", ""), 7: (0, 0, None, None, "", ""), 8: (0, 0, None, None, "", "")}
    changed = frame(spark, ["licensed under the apache software license version 2 0"])  # six of the seven pairs
    near = scan_licenses(changed).first()
    assert (near.n_base, near.base_labels, near.labels) == (0, "", "apache") and 0.8 < near.score < 0.9
    assert scan_licenses(changed, words_per_change=9).first().labels == ""


def changes_to(phrase, words):
    """Fewest changed words that turn some stretch of ``words`` into ``phrase``."""
    row = list(range(len(phrase) + 1))
    best = row[-1]
    for word in words:
        new = [0]
        for n, own in enumerate(phrase):
            new.append(min(row[n] + (own != word), row[n + 1] + 1, new[-1] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_license_notices_match_an_alignment_of_every_text(spark):
    rng = random.Random(3)
    texts = ["cc by cc by cc by cc by", "Mozilla Public License, v. 2.0", "mozilla public license " * 3000, "\n".join(["cc by"] * 20_000), *ODD]
    for _ in range(150):  # Notices with up to three changed words, some cut short, between other words
        words = []
        for phrase, _ in rng.sample(NOTICES, 2):
            part = phrase.split()
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(part))
                part[at:at + rng.randrange(2)] = rng.choice([[], ["new"], [rng.choice(part)]])
                part = part or ["new"]
            words += [*rng.choices(["the", "cc", "license", "version", "2"], k=rng.randrange(4)), *part]
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        base = {label: n for phrase, label in EXACT_PHRASES if (n := sum(
            words[at:at + len(phrase.split())] == phrase.split() for at in range(len(words))))}
        near = {label for phrase, label in NOTICES if changes_to(phrase.split(), words) <= len(phrase.split()) // 6}
        assert got[i].n_words == len(words) and got[i].base_labels == ",".join(sorted(base)), text
        assert got[i].labels == ",".join(sorted(near | set(base))), text
    assert got[0].labels == "cc-by" and got[1].labels == "mpl"
    assert scan_licenses(frame(spark, ["a"]).limit(0)).count() == 0


def test_quality_measures_and_policies(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    repeated = " ".join(f"w{i}" for i in range(10)) + " "
    texts = [clean, repeated * 3, "a\u00a0b c", "x|y " * 30, "same line\n" * 5 + clean, *ODD]
    ledger = build_ledger(frame(spark, texts)).cache()
    rows = {r.doc_id: r for r in ledger.withColumns({"base": passes(BASE), "kept": passes(STANDARD)}).collect()}
    assert (rows[0].n_words, rows[0].word_chars, rows[0].base, rows[0].kept) == (40, sum(map(len, clean.split())), True, True)
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].base) == (30, 30, False)
    assert (rows[2].n_words, rows[2].word_chars) == (2, 4)
    assert (rows[3].n_symbols, rows[3].kept) == (30, False)
    assert (rows[4].n_dup_lines, rows[4].n_lines) == (4, 6)
    assert rows[5].n_words == rows[6].n_words == rows[7].n_words == 0
    counts = {(r.version, r.rule): r.n_failed for r in ablations(ledger, [BASE, STANDARD]).collect()}
    assert counts["base", "few_words"] == sum(r.n_words < 20 for r in rows.values())


def test_urls(spark):
    urls = ["https://a.Example.ORG/es/x?y", "http://example.org/en/12#z", "http://example.org/en/2", "https://x.com/de/", "https://com",
            "https://y.net/", None, "no host", "https://notexample.org/es/", "a://b.org?x=/es/"]
    got = [tuple(r)[1:] for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()]
    assert got == [("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                   ("example.org", "/en/2", "org/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("com", "", None, "allow"),
                   ("y.net", "/", None, "allow"), ("", "", None, "block"), ("", "", None, "block"),
                   ("notexample.org", "/es/", "org/", "allow"), ("b.org", "", None, "allow")]
    with pytest.raises(ValueError):
        RuleTrie([("block", "a", "/"), ("block", "b", "/")], max_rules=1)


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up texts: "vorgle" stands for an insult.
    rng = random.Random(2)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    texts, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " vorgle"
        texts.append(". ".join(sentences))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:300], labels[:300])
    rows = toxicity.score_documents(frame(spark, texts[300:] + ODD), model).orderBy("doc_id").collect()
    assert [int(r.score >= 0.7) for r in rows[:100]] == labels[300:]
    assert all("vorgle" in r.worst_sentence for r, label in zip(rows, labels[300:]) if label)
    assert all(r.score < 0.1 for r in rows[100:])


def test_long_clean_texts_stay_clean(spark):
    # Made-up texts: "vorgle" stands for an insult, "grumpf" for a word that is seldom one.
    model = toxicity.SentenceModel(-7.0, {"vorgle": 9.0, "grumpf": 4.0})
    page = "The committee met again on Monday to read the minutes. " * 60 + "A grumpf neighbour came too. "
    clean = [page * (size // len(page)) for size in (100_000, 300_000, 1_000_000, 3_000_000)]
    rows = toxicity.score_documents(frame(spark, clean + [clean[2] + "You vorgle."]), model).orderBy("doc_id").collect()
    assert all(r.score < 0.1 for r in rows[:4])
    assert rows[4].score > 0.8 and "vorgle" in rows[4].worst_sentence


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_those_of_the_library(spark, tokenizer_file):
    encoder = PieceEncoder(read_spec(tokenizer_file), tuple)
    docs = frame(spark, ODD * 3)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file).collect()}
    assert counts == {i: (len((t or "").encode()), len(encoder.ids(t or ""))) for i, t in enumerate(ODD * 3)}
    for r in encode_documents(docs, tokenizer_file, leaf_chars=500, with_ids=True).collect():
        ids = encoder.ids(ODD[r.doc_id % len(ODD)] or "")
        assert r.ids == ids and r.decoded == encoder.tokenizer.decode(ids, skip_special_tokens=False)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_repeated_rows_and_null_ids_stay_apart(spark, tokenizer_file):
    texts = ["the MIT license " * 100, "quizzaciously vorgled " * 90, "short"]
    big = 2 ** 60 + 1
    rows = [(big, texts[0]), (big, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (5, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    encoder = PieceEncoder(read_spec(tokenizer_file), tuple)
    order = lambda found: sorted(found, key=str)
    want = order((i, len(encoder.ids(t))) for i, t in rows)
    assert order((r.doc_id, r.n_tokens) for r in count_tokens(docs, tokenizer_file).collect()) == want
    encoded = encode_documents(docs, tokenizer_file, leaf_chars=500, with_ids=True).collect()
    assert order((r.doc_id, tuple(r.ids)) for r in encoded) == order((i, tuple(encoder.ids(t))) for i, t in rows)
    assert order((r.doc_id, r.n_base) for r in scan_licenses(docs).collect()) == order((i, t.count("MIT license")) for i, t in rows)


def test_frequent_pieces_are_encoded_once(tokenizer_file):
    encoder, learnt = PieceEncoder(read_spec(tokenizer_file), tuple, max_pieces=40), []
    learn = encoder.learn
    encoder.learn = lambda pieces: (learnt.extend(pieces), learn(pieces))
    for i in range(200):
        pieces = ["license", f"word{i}", "the", "license"]
        assert encoder.values(pieces) == [tuple(encoder.ids(p)) for p in pieces]
        assert len(encoder.known) + len(encoder.older) <= 40
    assert learnt.count("license") == learnt.count("the") == 1


def test_joined_parts_equal_the_whole(tokenizer_file):
    encoder, rng = PieceEncoder(read_spec(tokenizer_file), tuple), random.Random(1)
    for alphabet in ("abcdefgh", "aab'st  ", "\u00e9\u00c8 \u65e5\u672cab", "''st!!--", "0123 9a", "\U0001f600\u200d"):
        for _ in range(30):
            text, leaf = "".join(rng.choices(alphabet, k=rng.randint(1, 900))), rng.randint(5, 400)
            parts = [text[i:i + leaf] for i in range(0, len(text), leaf)]
            assert join_tree(encoder.ids, parts, [encoder.ids(p) for p in parts]) == encoder.ids(text)


def test_mix_reaches_all_targets(spark):
    rows = [(i, "big" if i % 10 < 7 else f"s{i % 3}", ("en", "de", None)[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string")
    targets = {"source": {"big": 0.4, "other": 0.6}, "lang": {"en": 0.5, "de": 0.3, "other": 0.2}}
    mixed = mixing.mix_to_targets(docs, targets, mixing.F.lit(10)).collect()
    total = sum(r.probability for r in mixed)
    share = lambda test: sum(r.probability for r in mixed if test(r)) / total
    assert abs(share(lambda r: r.source == "big") - 0.4) < 0.01
    assert abs(share(lambda r: r.lang == "en") - 0.5) < 0.01 and abs(share(lambda r: r.lang is None) - 0.2) < 0.01
    assert max(r.probability for r in mixed) == 1 and abs(sum(r.sampled for r in mixed) - total) < 150
    assert mixing.mix_to_targets(docs.limit(0), targets, mixing.F.lit(10)).count() == 0


def test_rare_categories_do_not_shrink_the_sample(spark, caplog):
    rows = [(i, "big" if i % 3 == 0 else "small", "en" if i % 2 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows + [(6000, "big", None), (6001, "small", "fr")], "doc_id long, source string, lang string")
    targets = {"source": {"big": 0.2, "other": 0.8}, "lang": {"en": 0.5, "de": 0.39, "fr": 0.1, "other": 0.01}}
    mixed = mixing.mix_to_targets(docs, targets, mixing.F.lit(10)).collect()
    total = sum(r.probability for r in mixed)
    assert total > 4000 and all(r.probability == 1 for r in mixed[6000:])
    assert abs(sum(r.probability for r in mixed if r.source == "big") / total - 0.2) < 0.01
    assert abs(sum(r.probability for r in mixed if r.lang == "en") / total - 0.5 / 0.89) < 0.01
    assert "lang fr" in caplog.text and "lang other" in caplog.text and "source" not in caplog.text


def test_threads_follow_quotes(spark):
    # Made-up messages.
    rows = [(1, 0, "user", "How does it work?\nAnd why?"), (1, 1, "assistant", "Another topic"),
            (1, 2, "user", "> How  does it work?\nLike this"), (1, 3, "user", "> > How does it work?\n> Like this\nThanks"),
            (1, 4, None, "> never said\nHm"), (2, 0, "user", "> How does it work?"), (2, None, "user", None)]
    got = {(r.conv_id, r.turn): r for r in thread_messages(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [got[1, t].parent_turn for t in range(5)] == [None, None, 0, 2, None]
    assert [got[1, t].thread for t in range(5)] == [0, 1, 0, 0, 4]
    assert [got[1, t].place for t in range(5)] == [0, 3, 1, 2, 4]
    assert got[1, 3].formatted == "<|user|>\nThanks\n" and got[1, 3].quote_levels == 2
    assert got[2, 0].parent_turn is None and got[2, None].place == 1
    assert got[1, 4].formatted == "<|user|>\n> never said\nHm\n"


def test_quotes_are_found_at_any_level_and_wrapped_anew(spark):
    # Made-up messages.
    first = "Please send the signed minutes of the March meeting to all members before Friday"
    rows = [(1, 0, first), (1, 1, "An aside about something else entirely, not quoted"),
            (1, 2, ">> please send the signed minutes of the\n>>   March meeting to all members\nDone"),
            (1, 3, "> minutes of the March meeting\n\nWhich ones?\n>>> print(1)"), (1, 4, "> Done\r\nThanks"),
            (1, 5, None), (None, 1, first), (None, 2, "> " + first), (2, 0, "> " + first), (1, 4, "> Done\r\nThanks"),
            (3, 0, "a " * 50_000), (3, 1, "> a a a a a a\n" * 9000 + "b")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", mixing.F.lit("user"))
    got = sorted(thread_messages(messages, "{role}:{text}").collect(), key=lambda r: (r.conv_id or 0, r.turn, r.place))
    assert [(r.conv_id, r.turn, r.parent_turn, r.quote_levels, r.thread, r.place) for r in got[2:]] == [
        (1, 0, None, 0, 0, 0), (1, 1, None, 0, 1, 5), (1, 2, 0, 2, 0, 1), (1, 3, 0, 1, 0, 2), (1, 4, 2, 1, 0, 3), (1, 4, 2, 1, 0, 4),
        (1, 5, None, 0, 5, 6), (2, 0, None, 0, 0, 0), (3, 0, None, 0, 0, 0), (3, 1, 0, 1, 0, 1)]
    assert [r.formatted for r in got[4:8]] == ["user:Done", "user:Which ones?\n>>> print(1)", "user:Thanks", "user:Thanks"]
    assert [r.formatted for r in got[:2]] == ["user:" + first, "user:> " + first] and got[-1].formatted == "user:b"
    assert thread_messages(messages.limit(0)).count() == 0


def test_quoted_words_match_every_earlier_message(spark):
    rng = random.Random(8)
    texts = []
    for turn in range(60):  # Made-up messages: each quotes a piece of an earlier one, or something that nobody wrote.
        own = " ".join(f"w{rng.randrange(400)}" for _ in range(12))
        words = (rng.choice(texts)[0].split() if texts and turn % 4 else [f"x{turn}", "b", "c", "d", "e"])
        begin = rng.randrange(len(words) - 4)
        piece = words[begin:begin + rng.randrange(4, 9)]
        texts.append((own, ">" * rng.randrange(1, 4) + " " + " ".join(piece), piece))
    rows = [(i % 2, i, f"{quote}\n{own}", "user") for i, (own, quote, _) in enumerate(texts)]
    want = {}
    for i, (_, _, piece) in enumerate(texts):
        windows = {" ".join(piece[n:n + 4]) for n in range(len(piece) - 3)}
        hits = [(sum(f" {w} " in f" {texts[j][0]} " for w in windows), j) for j in range(i % 2, i, 2)]
        best = max(hits, default=(0, None))
        want[i] = best[1] if best[0] * 2 >= len(windows) else None
    got = thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, text string, role string")).collect()
    assert {r.turn: r.parent_turn for r in got} == want and len(set(want.values())) > 10
    # Long conversations are dealt to all tasks, others searched by one each, with the same result.
    placed = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(rows)], "row long, conv long, turn long, text string")
    found = [sorted(map(tuple, link_quotes(WorkTables(spark, "quotes"), placed, task_chars=n).collect())) for n in (0, 2600, 10 ** 6)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 10


def test_usual_conversations_are_searched_without_a_row_for_each_sequence(spark):
    # Made-up messages.
    rows = [(i, i % 5, i, f"> a b c d {i - 5}\na b c d {i}") for i in range(50)]
    placed = spark.createDataFrame(rows, "row long, conv long, turn long, text string")
    found = link_quotes(WorkTables(spark, "quotes"), placed)
    assert found.count() == 45 and "Generate" not in found._jdf.queryExecution().toString()
