"""Detect person names in runs of capitalised words, learning from the corpus with built-in Spark functions only.

A candidate run is a name if it has a title, contains a common given name, or is next to a context cue such as "said".
Words that often occur in such names are then used to label other candidates that contain them, in any document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import keeps_only_result, materialize

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Olivia
        Patricia Priya Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David George Hans Henry Jacques James
        Javier John José Joseph Juan Klaus Lucas Luis Manuel Matthew Michael Miguel Mohammed Nicolas Oliver Paul Peter
        Pierre Richard Robert Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# A word is learned as a name if it is part of one in at least this fraction of the candidates that contain it.
MIN_NAME_RATIO = 0.2

# Honorifics in English, German, French and Spanish.
_TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora",
    "male": "Mr Herr Monsieur Sr Señor",
    "any": "Dr Prof",
}
# Lower-case words inside names.
_PARTICLES = "al bin da de del della den der di du la le van von"
# Context cues that precede or follow a person's name.
_CUES_BEFORE = "asked dear interviewed married met thank thanked thanks told liebe lieber cher chère querida querido"
_CUES_AFTER = "asked died explained married met replied said says signed thanked told wrote sagte schrieb déclare dijo"
# Words that are capitalised because they start a sentence.
_SENTENCE_STARTERS = """also an and as ask at but by dear for from hello hi however if in later on so thank thanks that the then
    this to today when with yesterday das der die el la le les los"""
# Words that mark a candidate as the name of a place, an organisation or a work.
_NON_PERSON_NOUNS = """agency airport association avenue bank church city club college committee company corporation council
    county court department east foundation group hospital hotel house inc institute island kingdom lake licence license
    ltd ministry museum new news north office park party press republic river road school south states street times
    union united university west"""


def _regex_alternation(words: str) -> str:
    return "|".join(words.split())


_WORD = r"\p{Lu}(?:\p{Ll}++(?:\p{Lu}\p{Ll}++)?|\p{Lu}++)"
_INITIAL = r"(?:\p{Lu}(?:\. |['’]))?"
_TITLE = rf"(?:{_regex_alternation(' '.join(_TITLES.values()))})\.? "
_NAME_SEPARATOR = rf"(?:-| (?:(?:{_regex_alternation(_PARTICLES)}) ){{0,2}})"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)


def name_candidate_pattern(unless: str) -> str:
    """Build a regex for name candidates, excluding words where ``unless`` matches. The leading lookaheads fail fast."""
    word = rf"(?!{_TITLE}|{unless}){_INITIAL}{_WORD}"
    untitled = rf"(?!(?i:{_regex_alternation(_SENTENCE_STARTERS)})\b){word}(?:{_NAME_SEPARATOR}{word}){{1,9}}"
    titled = rf"(?:{_TITLE}){{1,3}}+{word}(?:{_NAME_SEPARATOR}{word}){{0,9}}"
    return rf"(?=\p{{Lu}})(?:(?=[\p{{L}}'’]++\.?{_NAME_SEPARATOR}\p{{Lu}})(?:{titled}|{untitled})|{_GIVEN_NAME})"


@keeps_only_result
def name_parts(runs: DataFrame) -> DataFrame:
    """Extract the name parts from each ``row``'s candidate ``run``s, using the context ``before`` and ``after`` them.

    Returns ``row``, the ``part`` as it is written, and ``female``: 1 or -1 where a title shows a given name's gender.
    """
    annotated = materialize(_annotate_name_candidates(runs))
    words = annotated.filter(~col("is_thing")).select(
        "*", posexplode("words").alias("place", "word")
    )
    words = words.withColumns(
        {"is_named": array_contains("named", col("word")), "word": lower("word")}
    )
    name_ratios = words.groupBy("word").agg(
        avg(col("is_named").cast("int")).alias("share"), count("*").alias("count")
    )
    lexicon = materialize(name_ratios.filter(col("share") >= MIN_NAME_RATIO))
    matched = salted_join(
        words.filter(size("named") == 0),
        lexicon.select("word"),
        ["word"],
        "row",
        sizes=lexicon,
    )
    # The first word of a sentence is always capitalised, so it only counts if it is in the lexicon itself.
    slice_start = when(col("opens_sentence") & (col("place") > 0), 2).otherwise(1)
    inferred = matched.select(
        "row", explode(F.slice("words", slice_start, size("words"))).alias("part")
    )
    rule_matches = annotated.select(
        "row", "female", posexplode("named").alias("place", "part")
    )
    with_gender = rule_matches.select(
        "row", "part", when(col("place") == 0, col("female")).alias("female")
    )
    return with_gender.unionByName(inferred, allowMissingColumns=True)


def given_name_pool(part: Column, female: Column) -> Column:
    """Return the index of the ``GIVEN_NAMES`` entry for a given name's script and gender, or null for other names."""
    known_cases, inferred_cases = [], []
    for pool_index, ((script, gender), names) in enumerate(GIVEN_NAMES.items()):
        known_cases.append(when(part.isin(*map(str.lower, names)), pool_index))
        matches_gender = female > 0 if gender == "female" else female < 0
        inferred_cases.append(
            when(matches_gender & part.rlike(rf"^\p{{Is{script}}}"), pool_index)
        )
    return coalesce(*known_cases, *inferred_cases)


def _annotate_name_candidates(runs: DataFrame) -> DataFrame:
    """Split each candidate into ``words`` and list in ``named`` those that it or its context identifies as a name."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(text, lit(_WORD), 0)

    def has_title(gender: str) -> Column:
        return run.rlike(
            rf"^(?:{_TITLE})*?(?:{_regex_alternation(_TITLES[gender])})\.? "
        ).cast("int")

    run, before = col("run"), col("before")
    words = extract_words(regexp_replace(run, _TITLE, ""))
    is_non_person = run.rlike(rf"(?i)\b(?:{_regex_alternation(_NON_PERSON_NOUNS)})\b")
    preceding_names = r"(?:\p{Lu}\p{L}++(?: and |,? )){0,12}"
    follows_cue = before.rlike(
        rf"\b(?iu:{_regex_alternation(_CUES_BEFORE)}) {preceding_names}\z"
    )
    has_cue = follows_cue | col("after").rlike(
        rf"^ (?:{_regex_alternation(_CUES_AFTER)})\b"
    )
    words_from_given_name = extract_words(
        regexp_extract(run, rf"(?<!\p{{L}})(?iu:{_GIVEN_NAME})(?!\p{{L}}).*", 0)
    )
    return runs.select(
        "row",
        words.alias("words"),
        when(run.rlike(f"^{_TITLE}") | has_cue & ~is_non_person, words)
        .otherwise(words_from_given_name)
        .alias("named"),
        when(size(words) > 1, has_title("female") - has_title("male")).alias("female"),
        is_non_person.alias("is_thing"),
        (~before.rlike(r"[\p{L},] \z")).alias("opens_sentence"),
    )
