"""Near-duplicate texts, repeated passages, languages and personal data on small invented texts."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pedalflow.llm import languages, near_texts, repeated_spans, surrogates
from pedalflow.llm.hashing import word_hashes

DOCS = "doc_id long, text string, lang string, kept string, hash string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], DOCS)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["One  two\tTHREE", None, "", "three", "x" * 3_000_000 + " two", "É é\x0btwo three"]
    one, none, empty, three, long, accents = word_hashes(texts)
    assert len(one) == 3 and len(none) == len(empty) == 0
    assert three[0] == one[2] and long[1] == one[1]
    assert len(accents) == 3 and accents[0] != accents[1]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "a b"), (904, "A  b"), (905, "a b c"), (None, "a b")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([30, 90, 400]))
        for copy in range(rng.choice([1, 3, 30])):
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((group * 50 + copy, " ".join(text)))
    rows.append(rows[-1])
    sets = {i: shingles(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for _ in range(40):
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and component[a] != component[b] and 100 * both >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = near_texts.near_duplicate_texts(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), component[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    changed = words[:50] + ["other"] + words[51:80] + ["another"] + words[81:]
    both, either = shingles(" ".join(words)) & shingles(" ".join(changed)), shingles(" ".join(words)) | shingles(" ".join(changed))
    assert 0.8 <= len(both) / len(either) < 0.85
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")])
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_repeated_passages_stay_once(spark):
    passage = "Here is a passage of some length. It has a second sentence as well! And it ends with a third one. "
    rows = [(1, "First text begins. " + passage + "First text ends."), (2, "Second text is another. " + passage + "Bye now."),
            (3, passage), (4, "A clean text.\nIt repeats nothing at all, so it stays."), (5, None), (6, ""), (None, passage)]
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(table(spark, rows + rows[3:4])).collect()}
    for kept in (1, 4, 5, 6, None):
        assert got[kept].text == dict(rows)[kept] and got[kept].removed_sentences == 0
    assert got[2].text == "Second text is another. Bye now." and got[2].removed_sentences == 3
    assert got[3].text == "" and got[3].hash == "y"


def test_cut_passages_equal_a_search_in_order(spark):
    rng = random.Random(8)
    words = "the a river stone walked, slowly under green bridges while people sang old songs again".split()
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(2, 30))) + rng.choice(". ! ? \n".split(" ")) + " "
    pool = [sentence() for _ in range(60)]
    rows = [(i, "".join(rng.choice(pool) if rng.random() < 0.6 else sentence() for _ in range(rng.randrange(25)))) for i in range(150)]
    rows += [(200 + i, rows[i % 7][1]) for i in range(20)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        parts, starts = repeated_spans.text_parts(text)
        out = [False] * len(parts)
        for first, end, value in zip(*(found.tolist() for found in repeated_spans.part_runs(parts, starts))):
            if value in seen:
                out[first:end] = [True] * (end - first)
            seen.add(value)
        expected[doc_id] = "".join(part for part, gone in zip(parts, out) if not gone)
    for block in (repeated_spans.BLOCK, 50):
        got = repeated_spans.remove_repeated_spans(table(spark, rows).repartition(5), block).collect()
        assert {r.doc_id: r.text for r in got} == expected
    assert sum(map(len, expected.values())) < 0.8 * sum(len(text) for _, text in rows)


def test_repeats_that_break_sentences_are_cut(spark):
    # Made-up words; each passage of 51 words starts and ends within a sentence.
    rng = random.Random(8)

    def words(n, stops=0.0):
        return " ".join(f"w{rng.randrange(10**6)}" + "." * (rng.random() < stops) for _ in range(n))

    passages = [words(51, stops) for stops in (0, 0.03, 0.05, 0.1, 0.2) for _ in range(40)]
    rows = [(i + 1_000 * copy, f"{words(9)} {p} {words(9)}.") for copy in (0, 1) for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(table(spark, rows)).collect()}
    for i, passage in enumerate(passages):
        assert got[i] == rows[i][1]
        own = set(rows[i + len(passages)][1].split()) - set(passage.split())
        left = got[i + 1_000].split()
        assert own <= set(left) and len(left) <= 18 + 51 - 15


def test_sentences_join_to_the_text():
    for text in ("", " ", "a", "One. Two!) Three?\n\nFour", "...  x\n", "No end", " a  b" * 40 + "\n c"):
        assert "".join(repeated_spans.sentences(text)) == "".join(repeated_spans.text_parts(text)[0]) == text


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up languages, each with syllables of its own.
    rng = random.Random(3)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schl", "eng", "ich", "ver"], "zz": ["ção", "lha", "os", "em"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    known = spark.createDataFrame([(text(lang, 80), lang) for lang in syllables for _ in range(30)]
                                  + [(None, "xx"), ("no label", None)], "text string, lang string")
    dictionaries = languages.fit_dictionaries(known)
    assert sorted(dictionaries) == sorted(syllables)
    asked = [(lang, text(lang, n)) for lang in syllables for n in (5, 50, 5_000)]
    asked += [("und", None), ("und", ""), ("und", "12 $$ 34"), ("und", "½ ²")]
    found = spark.createDataFrame(asked, "truth string, text string").select(
        "truth", languages.identify(F.col("text"), dictionaries).alias("l")).collect()
    assert all(r.truth == r.l.lang and 0 <= r.l.score <= 1 and r.l.rejected == (r.truth == "und") for r in found)


def test_copies_do_not_fill_a_dictionary(spark):
    texts = ["first", "second", "third"]
    rows = [(text, "xx") for text in texts for _ in range(languages.SAMPLE_TEXTS)]
    found = languages.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(found["xx"].decode().split()) == texts


# Invented personal data; the card numbers are well-known test numbers.
PRIVATE = [
    (1, "Write to Jo.Doe@mail.example.com, or call +1 (212) 555-0143."),
    (2, "call (212) 555-0143 from 10.1.2.3; card 4111 1111 1111 1111 or 4111111111111111"),
    (3, 'TOKEN = "AB12CD34EF56AB12CD34EF56" of Mrs. Berg and Anna Berg, not of Иван Петров.'),
    (4, "Order 1234567890123456 of version 1.2.3.4.5 costs 99.50, says nobody."),
    (5, None), (6, ""), (7, "jo.doe@mail.example.com"),
]


def test_surrogates_keep_kind_and_coreference(spark):
    def run(key):
        rows = surrogates.replace_personal_data(table(spark, PRIVATE), key).collect()
        return {r.doc_id: r.text for r in rows}, {r.doc_id: r.replaced for r in rows}

    text, replaced = run("k1")
    assert [replaced[i] for i in range(1, 8)] == [2, 4, 6, 0, 0, 0, 1]
    assert all(text[i] == dict(PRIVATE)[i] for i in (4, 5, 6))
    for value in ("Doe@mail", "555-0143", "10.1.2.3", "1111 1111", "AB12CD34", "Berg", "Anna", "Иван", "Петров"):
        assert not any(value in (t or "") for t in text.values())
    assert text[7] in text[1]
    phone = text[2].split("call ")[1].split(" from")[0]
    assert phone in text[1] and phone[0] == "(" and "+1 (" in text[1]
    spaced, plain = text[2].split("card ")[1].split(" or ")
    assert spaced.replace(" ", "") == plain and plain[0] == "4" and len(spaced) == 19
    title, given, surname = text[3].split(" of Mrs. ")[1].split(",")[0].partition(" and ")[0], *text[3].split(" and ")[1].split(",")[0].split()
    assert title == surname and given in surrogates.GIVEN_NAMES["female, Latin"]
    assert text[3].split("not of ")[1].split()[0] in surrogates.GIVEN_NAMES["male, Cyrillic"]
    assert run("k1")[0] == text and run("k2")[0][7] != text[7]


def test_cards_end_before_the_next_number(spark):
    # Well-known test numbers.
    after = ["12/27", "123", "7", "99.50", "2027", "12-27"]
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "41111111 11111111", "378282246310005", "3782 822463 10005"]
    rows = [(i, f"ref 35 {card} {rest}") for i, (card, rest) in enumerate(itertools.product(cards, after))]
    for row in surrogates.replace_personal_data(table(spark, rows), "k").collect():
        card, rest = list(itertools.product(cards, after))[row.doc_id]
        assert row.replaced == 1 and card not in row.text, (card, rest, row.text)
        assert row.text.startswith("ref 35 ") and row.text.endswith(f" {rest}") and len(row.text) == len(dict(rows)[row.doc_id])


def test_secrets_of_letters_alone_are_replaced(spark):
    # Made-up secrets.
    rows = [(1, "password: correcthorsebatterystaple"), (2, 'API_KEY="correcthorsebatterystaple"'), (3, "My secret is safe.")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    assert [got[i].replaced for i in (1, 2, 3)] == [1, 1, 0] and got[3].text == rows[2][1]
    assert not any("correct" in r.text for r in got.values())


def test_names_are_replaced_where_they_stand_alone(spark):
    # Made-up people.
    rows = [(1, "Anna Petrova called. Petrova left, and Anna's Petrovan friend with her."), (2, "Petrova alone, in another text."),
            (3, "Mr. Berg met Dr. Berg-Stein. Berg-Stein knew Berg.")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    given, surname = got[1].text.split()[:2]
    assert got[1].text == f"{given} {surname} called. {surname} left, and {given}'s Petrovan friend with her."
    assert (given, surname) != ("Anna", "Petrova") and [got[i].replaced for i in (1, 2, 3)] == [4, 0, 4]
    assert got[2].text == rows[1][1]
    berg, stein = got[3].text.split()[1], got[3].text.split()[4].rstrip(".")
    assert got[3].text == f"Mr. {berg} met Dr. {stein}. {stein} knew {berg}." and "Berg" not in berg + stein


def test_different_values_get_different_surrogates(spark):
    rows = [(i, f"Mr. Name{chr(97 + i % 26)}{chr(97 + i // 26)} has 078-05-{i:04d}") for i in range(600)]
    got = [r.text.split() for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()]
    assert len({g[1] for g in got}) == len({g[3] for g in got}) == 600


@pytest.mark.parametrize("run", [
    near_texts.near_duplicate_texts, repeated_spans.remove_repeated_spans,
    lambda docs: surrogates.replace_personal_data(docs, "k")])
def test_empty_tables(spark, run):
    assert run(table(spark, [])).count() == 0


def test_secrets_are_replaced_whole(spark):
    # Made-up secrets of many lengths and signs.
    rng = random.Random(1)
    made_up = ["".join(rng.choices("abcXYZ0189._/+-=$%", k=n - 2)) + "7z" for n in (8, 12, 16, 40, 128, 129, 300, 500)]
    made_up += ["hunter2secret", "correct.horse.battery.staple", "a@b.example.com/x"]
    rows = [(i, form.format(value)) for i, (form, value) in enumerate(itertools.product(["password: {} end", 'token="{}"'], made_up))]
    rows.append((99, "The password: required. My secret: nothing, really."))
    for row in surrogates.replace_personal_data(table(spark, rows), "k").collect():
        before = dict(rows)[row.doc_id]
        if row.doc_id == 99:
            assert row.text == before and row.replaced == 0
        else:
            value = made_up[row.doc_id % len(made_up)]
            assert row.replaced == 1 and len(row.text) == len(before) and value[-8:] not in row.text and value[:8] not in row.text


def test_names_beyond_the_lists_and_in_capitals(spark):
    # Invented people and numbers.
    rows = [(1, "My name is Priya Sharma. Sharma called 555 123 4567."), (2, "MARIA LOPEZ and Maria Lopez"), (3, "Dr May came in May."),
            (4, "We met in May, dear friends.")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    assert not any(name in got[1].text for name in ("Priya", "Sharma", "555")) and got[1].replaced == 4
    capitals, plain = got[2].text.split(" and ")
    assert capitals == plain.upper() and "Lopez" not in plain and "Maria" not in plain
    assert got[3].text.endswith(" came in May.") and not got[3].text.startswith("Dr May") and got[4].text == rows[3][1]


def test_very_long_texts_end_no_task(spark):
    # Made-up texts that make matchers go back and forth.
    rows = [(1, "x@" + "a." * 40_000), (2, "token=" + "k9" * 100_000), (3, "1 " * 100_000), (4, "A-" * 50_000 + "@"), (5, "Mr " + "Ab-" * 50_000)]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, rows), "k").collect()}
    assert len(got) == 5 and "k9k9k9" not in got[2].text and len(got[2].text) == len(rows[1][1])


def test_texts_without_personal_data_stay_where_they_are_read(spark):
    rows = [(i, f"plain words {'abcdefgh'[i % 8] * (i + 1)}") for i in range(60)] + [(60, "Invented: write to someone@example.com")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = surrogates.replace_personal_data(table(spark, rows), "k").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r.doc_id, r.text) for r in got if r.doc_id < 60] == rows[:60]
    assert [r.replaced for r in got if r.doc_id == 60] == [1]
