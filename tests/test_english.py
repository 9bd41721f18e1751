"""Tests for the built-in English lemmatizer, using real words and the annotated sample sentences."""

from collections import defaultdict
from statistics import fmean

from gistmill.queries import models, texts
from tests.samples import read_rows, sorted_rows, write_tables

# These form:lemma pairs hold in any corpus, even one containing the misleading stems below.
CORPUS_INDEPENDENT_LEMMAS = """
    was:be has:have wolves:wolf knives:knife buses:bus caches:cache played:play located:locate founded:found using:use
    texas:texas charles:charles angeles:angeles christmas:christmas WOLVES:wolf Texas:texas
"""
MISLEADING_STEMS = (
    "texa charle angel angele christma wolve knive buse cach us locat playe wa ha"
)

# These form:lemma pairs hold when the corpus contains all of the listed forms and lemmas.
CORPUS_DEPENDENT_LEMMAS = """
    cats:cat books:book rivers:river towns:town days:day keys:key ideas:idea photos:photo houses:house cases:case
    boxes:box churches:church dishes:dish glasses:glass buzzes:buzz heroes:hero tomatoes:tomato quizzes:quiz
    cities:city babies:baby flies:fly movies:movie ties:tie cookies:cookie thieves:thief loaves:loaf wives:wife
    moves:move caves:cave gloves:glove children:child women:woman feet:foot mice:mouse geese:goose crises:crisis
    walked:walk opened:open visited:visit wanted:want fixed:fix snowed:snow stayed:stay added:add filled:fill
    hoped:hope hopped:hop cared:care stared:stare starred:star planned:plan planed:plane loved:love danced:dance
    stopped:stop admitted:admit travelled:travel tried:try carried:carry died:die tied:tie agreed:agree freed:free
    argued:argue needed:need passed:pass walking:walk reading:read singing:sing seeing:see agreeing:agree flying:fly
    hoping:hope hopping:hop caring:care making:make writing:write arguing:argue running:run swimming:swim
    beginning:begin dying:die lying:lie tying:tie going:go went:go took:take written:write bought:buy caught:catch
    glass:glass virus:virus basis:basis this:this his:his gas:gas news:news series:series physics:physics
    perhaps:perhaps james:james paris:paris bed:bed red:red seed:seed need:need feed:feed speed:speed shed:shed
    hundred:hundred king:king thing:thing spring:spring bring:bring during:during evening:evening morning:morning
    new:new jam:jam see:see fee:fee she:she the:the even:even car:car ad:ad hi:hi be:be
"""


def parse_lemma_pairs(text: str) -> dict[str, str]:
    return dict(pair.split(":") for pair in text.split())


def predict_lemmas(spark, base_dir, forms: list[str]) -> dict[str, str]:
    data_dir = write_tables(
        base_dir,
        tagged_sentences=[(1, "train", [(form, "wrong", "X") for form in forms])],
    )
    return dict(
        models.builtin_english_lemmas(spark, data_dir)
        .select("form", "predicted_lemma")
        .collect()
    )


def test_lemmas_of_common_words_and_names_are_corpus_independent(spark, tmp_path):
    expected = parse_lemma_pairs(CORPUS_INDEPENDENT_LEMMAS)
    actual = predict_lemmas(spark, tmp_path, [*expected, *MISLEADING_STEMS.split() * 9])
    assert {form: actual[form] for form in expected} == expected


def test_resolves_forms_to_lemmas_present_in_corpus(spark, tmp_path):
    expected = parse_lemma_pairs(CORPUS_DEPENDENT_LEMMAS)
    actual = predict_lemmas(spark, tmp_path, [*expected, *expected.values()])
    assert {form: actual[form] for form in expected} == expected


def test_rejects_unattested_or_rare_candidate_lemmas(spark, tmp_path):
    forms = ["memphas", "glorped", "blicking", *["marseilles"] * 200, "marseille"]
    assert predict_lemmas(spark, tmp_path, forms) == {form: form for form in forms}


def test_infers_lemma_from_two_forms_only_if_spelling_is_unambiguous(spark, tmp_path):
    expected = parse_lemma_pairs(
        "jumps:jump jumped:jump waxes:waxes waxed:waxed baked:baked baking:baking"
    )
    assert predict_lemmas(spark, tmp_path, list(expected)) == expected


def test_meets_accuracy_thresholds_on_annotated_lemmas(spark, large_sample_dir):
    tokens_by_sentence = {
        row["sentence_id"]: row["tokens"]
        for row in read_rows(large_sample_dir, "tagged_sentences")
    }
    matches = defaultdict(list)
    for sentence_id, token_index, form, predicted in models.builtin_english_lemmas(
        spark, large_sample_dir
    ).collect():
        lemma = tokens_by_sentence[sentence_id][token_index]["lemma"]
        if lemma and form.startswith(lemma):
            matches[form.removeprefix(lemma).replace("es", "s")].append(
                predicted == lemma
            )
    assert (
        fmean(matches[""]) >= 0.98
        and min(fmean(matches[suffix]) for suffix in ("s", "ed", "ing")) >= 0.6
    )


def test_every_form_gets_a_lemma(spark, small_dir):
    sentences = read_rows(small_dir, "tagged_sentences")
    tokens = [
        (row["sentence_id"], *indexed_token)
        for row in sentences
        for indexed_token in enumerate(row["tokens"] or [])
    ]
    expected = [
        (sentence_id, i, token["form"])
        for sentence_id, i, token in tokens
        if token and token["form"] is not None
    ]
    rows = sorted_rows(models.builtin_english_lemmas(spark, small_dir).dropna())
    assert [row[:3] for row in rows] == sorted(expected)


def test_preprocessing_uses_lemmas_attested_in_any_article(spark, tmp_path):
    summary = "The children's teachers were given 2 series of stories about themselves, located in Texas."
    data_dir = write_tables(
        tmp_path,
        articles=[(1, "", summary, None, None), (2, "", "", "A teacher.", None)],
    )
    assert sorted_rows(texts.english_token_pages(spark, data_dir)) == [
        (1, "", "child teacher give <NUMBER> series story locate texas".split(), []),
        (2, "", [], ["teacher"]),
    ]
