"""Pseudonymize personal data and secrets with keyed surrogates, using only built-in Spark functions.

Each mention is normalized to an *identity* that ignores case and formatting. Every identity in the corpus maps to
one surrogate, which is written back in each mention's original case and format. Mentions of the same entity
therefore stay consistent within and across documents, and distinct entities stay distinct.

==============  ==========================================================================================
given_name      Another given name of the same gender and script, prefixed with syllables once all are used
name            Letters of the same script, vowels for vowels; preserves gendered suffixes
email           Letters as for names; preserves punctuation and the top-level domain
phone, ssn      Random digits; preserves punctuation and the country code
card            Random digits; preserves the first digit and the result of the Luhn check
iban            Random digits; preserves the letters and the result of the mod-97 check
ip              Random octets with the same number of digits
ipv6, mac       Random hexadecimal digits; preserves the group that determines an IPv6 address's scope
secret          Random characters of the same class; preserves hexadecimal format and vendor prefixes
==============  ==========================================================================================
"""

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from meterflow.errors import BadDataError
from meterflow.llm.documents import ROWS_PER_SALT, document_id
from meterflow.llm.entities import (
    API_KEY_PATTERNS,
    split_gaps_and_mentions,
    has_entity_markers,
    classify_mention,
    extract_name_candidates,
    unescaped,
    mark_entities,
)
from meterflow.llm.names import GIVEN_NAMES, given_name_pool, name_parts
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import keeps_only_result, materialize

# After this many collisions a format is considered nearly exhausted, and each further attempt widens it.
FORMAT_PRESERVING_ATTEMPTS = 6
MAX_ATTEMPTS = 40
# Number of collisions after which another syllable is prepended to a given name.
ATTEMPTS_PER_SYLLABLE = 3

_ENTITY_KEY_COLUMNS = ["kind", "identity"]
_NUMBER_KINDS = ("phone", "ssn", "card", "iban")
# A phone number's country code, or the vendor prefix of an API key.
_PRESERVED_PREFIX_PATTERNS = {
    "phone": r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)",
    "secret": f"^(?:{'|'.join(API_KEY_PATTERNS)})",
}
# The top-level domain, and gendered suffixes of family and given names.
_PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": r"(?<=..)(?:[eo]v[aá]?|sk[aiy]|son|dóttir|[ео]ва?|ина?|ская|ский|ος|ης|ου|[aаяαη])$",
}
# Lowercase character classes and their replacement alphabets. Letters of other scripts fall back to Latin.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "".join(map(chr, range(ord("ب"), ord("غ") + 1))),
    r"\p{IsHebrew}": "".join(map(chr, range(ord("א"), ord("ת") + 1))),
    r"\p{IsDevanagari}": "".join(map(chr, range(ord("क"), ord("ह") + 1))),
    r"\p{IsHiragana}": "".join(map(chr, range(ord("あ"), ord("ん") + 1))),
    r"\p{IsKatakana}": "".join(map(chr, range(ord("ア"), ord("ン") + 1))),
    r"\p{IsHangul}": "".join(map(chr, range(ord("가"), ord("힣"), 28))),
    r"\p{IsHan}": "".join(map(chr, range(ord("一"), ord("一") + 200))),
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# A consonant-vowel template for each script that has given names.
_SYLLABLES = {"latin": "ba", "cyrillic": "ба", "greek": "βα"}
_ENTITIES_TYPE = "array<struct<kind string, start long, length int, surrogate string>>"


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Replace entities with surrogates, returning ``doc_id``, ``text``, ``n_entities`` and ``entities`` per row.

    ``entities`` lists each mention's ``kind``, its zero-based ``start`` and ``length`` in the original text (in code
    points) and its ``surrogate``, but not the original value. Surrogates depend on ``secret`` and on the set of
    entities, not on row order. They are unique per identity and never equal an identity found in the corpus.
    Raises ``BadDataError`` if a kind runs out of surrogates. A name detected in a text is replaced throughout that
    text, case-insensitively.

    Texts without entities, including null and empty ones, are returned unchanged, and long texts are not truncated.
    Ids may be null or duplicated, other columns are ignored, and empty input returns no rows. Each text is scanned
    once, and shuffled only if it has a match. Scratch tables contain original values, and query plans contain a key
    derived from ``secret``, so both must be protected.
    """
    row_id = monotonically_increasing_id().alias("row")
    marked = col("marked")
    scanned = materialize(
        docs.select(
            row_id,
            document_id(),
            mark_entities(col("text").cast("string")).alias("marked"),
        )
    )
    marked_docs = materialize(scanned.filter(has_entity_markers(marked)))
    parts = name_parts(extract_name_candidates(marked_docs))
    split_docs = materialize(_split_at_mentions(marked_docs, parts))

    mentions = _explode_mentions(split_docs)
    genders = parts.groupBy(
        lit("name").alias("kind"), lower("part").alias("identity")
    ).sum("female")
    counts = (
        mentions.groupBy(_ENTITY_KEY_COLUMNS)
        .count()
        .join(genders.toDF(*_ENTITY_KEY_COLUMNS, "female"), _ENTITY_KEY_COLUMNS, "left")
    )
    entities = materialize(
        counts.withColumn("pool", given_name_pool(col("identity"), col("female")))
    )
    surrogates = _assign_surrogates(
        entities.select(*_ENTITY_KEY_COLUMNS, "pool"), secret
    )
    replacements = _collect_entities_per_row(
        salted_join(
            mentions,
            surrogates,
            _ENTITY_KEY_COLUMNS,
            "row",
            "inner",
            entities,
            ROWS_PER_SALT,
        )
    )

    empty_entities = array().cast(_ENTITIES_TYPE)
    joined = split_docs.join(replacements, "row", "left").withColumn(
        "entities", coalesce("entities", empty_entities)
    )
    rewritten = joined.select(
        "doc_id", _interleave(col("gaps"), col("entities.surrogate")), "entities"
    )
    unchanged = scanned.filter(~has_entity_markers(marked)).select(
        "doc_id", unescaped(marked), empty_entities
    )
    texts = unchanged.union(rewritten).toDF("doc_id", "text", "entities")
    return texts.select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def _split_at_mentions(marked_docs: DataFrame, parts: DataFrame) -> DataFrame:
    """Split each text into its ``mentions`` and the ``gaps`` around them."""
    names = parts.groupBy("row").agg(
        array_join(collect_set("part"), "|").alias("names")
    )
    pieces = split_gaps_and_mentions(col("marked"), col("names")).alias("pieces")
    return (
        marked_docs.join(names, "row", "left")
        .select("row", "doc_id", pieces)
        .select(
            "row",
            "doc_id",
            F.filter("pieces", lambda _, index: index % 2 == 1).alias("mentions"),
            F.filter("pieces", lambda _, index: index % 2 == 0).alias("gaps"),
        )
    )


def _explode_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its ``kind``, preserved ``prefix``, ``body`` to replace and ``identity``."""

    def to_mention_struct(mention: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            mention.alias("mention"),
            F.length(get("gaps", index)).alias("gap"),
        )

    normalized_body = when(
        _is_numeric_kind(), regexp_replace("body", r"\P{Alnum}", "")
    ).otherwise(col("body"))
    return (
        split_docs.select("row", inline(transform("mentions", to_mention_struct)))
        .withColumn("kind", classify_mention(col("mention")))
        .withColumn(
            "prefix", _extract_by_kind(col("mention"), _PRESERVED_PREFIX_PATTERNS)
        )
        .withColumn("body", substr("mention", F.length("prefix") + 1))
        .withColumn("identity", lower(normalized_body))
    )


def _collect_entities_per_row(mentions: DataFrame) -> DataFrame:
    """Format each ``surrogate`` like its mention, and collect the ``entities`` of each ``row`` in order."""

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    body = col("body")
    surrogate = col("surrogate")
    formatted_digits = _interleave(
        split(body, r"\d"), regexp_extract_all(surrogate, lit(r"\d"), 0)
    )
    cased_chars = zip_with(
        _split_characters(body), _split_characters(surrogate), match_case
    )
    is_uppercase_name = (col("kind") == "name") & (body == upper(body))
    formatted = when(_is_numeric_kind(), formatted_digits).when(
        is_uppercase_name, upper(surrogate)
    )
    replacement = concat("prefix", formatted.otherwise(array_join(cased_chars, "")))
    length = F.length("mention")
    kind = (
        when(col("pool").isNotNull(), "given_name").otherwise(col("kind")).alias("kind")
    )
    end = F.sum(col("gap") + length).over(Window.partitionBy("row").orderBy("place"))
    entity = struct(
        kind,
        (end - length).alias("start"),
        length.alias("length"),
        replacement.alias("surrogate"),
    )
    entity_rows = mentions.select(
        "row", struct("place", entity.alias("entity")).alias("placed")
    )
    return entity_rows.groupBy("row").agg(
        sort_array(collect_list("placed"))["entity"].alias("entities")
    )


@keeps_only_result
def _assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each of the distinct entities.

    A candidate collides if it equals an original identity, is already assigned, or was also generated for an entity
    with a smaller key. Only colliding entities are retried.
    """
    key = hmac.new(secret.encode(), b"surrogates", "sha256").hexdigest()
    assigned = []
    reserved = entities.select(col("identity").alias("surrogate"))
    pending = entities
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "seed",
            sha2(concat_ws(" ", lit(key), lit(attempt), *_ENTITY_KEY_COLUMNS), 256),
        )
        candidates = materialize(_generate_surrogates(seeded, attempt))
        available = candidates.join(reserved, "surrogate", "left_anti").groupBy(
            "surrogate"
        )
        accepted = materialize(
            available.agg(
                F.min(struct(*_ENTITY_KEY_COLUMNS, "pool")).alias("first")
            ).select("first.*", "surrogate")
        )
        assigned.append(accepted)
        if accepted.count() == candidates.count():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(accepted.select("surrogate"))
        pending = candidates.drop("surrogate").join(
            accepted, _ENTITY_KEY_COLUMNS, "left_anti"
        )
    raise BadDataError(
        f"{pending.count()} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _generate_surrogates(entities: DataFrame, attempt: int) -> DataFrame:
    """Generate a ``surrogate`` from each entity's ``seed``. Later attempts make it longer than the identity."""
    extra_chars = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    identity = col("identity")
    kind = col("kind")
    seed = col("seed")
    randomized = col("drawn")
    stem = F.left(identity, F.length(identity) - F.length("ending"))
    padded_stem = concat(stem, repeat(F.right(stem, lit(1)), extra_chars))
    candidates = (
        entities.withColumn(
            "ending", _extract_by_kind(identity, _PRESERVED_SUFFIX_PATTERNS)
        )
        .withColumn(
            "is_hex",
            kind.isin("secret", "ipv6", "mac") & identity.rlike(r"^[a-f\d:]+$"),
        )
        .withColumn("drawn", _randomize_characters(padded_stem, seed, col("is_hex")))
    )
    surrogate = (
        when(
            col("pool").isNotNull(),
            _generate_given_name(col("pool"), seed, attempt // ATTEMPTS_PER_SYLLABLE),
        )
        .when(
            kind == "ip",
            _randomize_ip_address(identity, seed, any_length=extra_chars > 0),
        )
        .when(kind == "ipv6", overlay(randomized, substring_index(identity, ":", 1), 1))
        .when(kind == "card", _match_card_checksum(identity, randomized))
        .when(
            kind == "iban",
            _match_iban_checksum(padded_stem, randomized, _iban_remainder(identity)),
        )
        .otherwise(concat(randomized, "ending"))
    )
    return candidates.select(*_ENTITY_KEY_COLUMNS, "pool", surrogate.alias("surrogate"))


def _generate_given_name(pool: Column, seed: Column, num_syllables: int) -> Column:
    """Pick a name from the pool and prepend ``num_syllables`` random syllables, preserving its gendered suffix."""
    names = get(
        lit(
            [
                [name.lower() for name in pool_names]
                for pool_names in GIVEN_NAMES.values()
            ]
        ),
        pool,
    )
    syllable = get(lit([_SYLLABLES[script] for script, _ in GIVEN_NAMES]), pool)
    name = get(names, pmod(xxhash64(seed), size(names)).cast("int"))
    return (
        concat(
            _randomize_characters(repeat(syllable, num_syllables), seed, lit(False)),
            name,
        )
        if num_syllables
        else name
    )


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace every letter and digit with a random character of the same class."""

    def replace_character(character: Column, index: Column) -> Column:
        by_class = (
            when(character.rlike(pattern), lit(letters))
            for pattern, letters in _ALPHABETS.items()
        )
        alphabet = coalesce(
            when(is_hex & (character >= "a"), lit("abcdef")), *by_class, character
        )
        return substr(
            alphabet,
            pmod(xxhash64(seed, index), F.length(alphabet)).cast("int") + 1,
            lit(1),
        )

    return array_join(transform(_split_characters(text), replace_character), "")


def _randomize_ip_address(address: Column, seed: Column, any_length: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        # Range boundaries for octets with one, two and three digits.
        bounds = lit([0, 10, 100, 256])
        low, high = (
            (0, 256)
            if any_length
            else (get(bounds, F.length(octet) - 1), get(bounds, F.length(octet)))
        )
        return (pmod(xxhash64(seed, index), lit(high - low)) + low).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _match_card_checksum(original: Column, digits: Column) -> Column:
    """Return ``digits`` with the first digit of ``original`` and a check digit that matches its Luhn sum mod 10."""
    body = concat(
        F.left(original, lit(1)), substr(digits, lit(2), F.length(digits) - 2)
    )
    check_digit = pmod(_luhn_sum(original) - _luhn_sum(concat(body, lit("0"))), lit(10))
    return concat(body, check_digit.cast("string"))


def _luhn_sum(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).try_cast("int")

    return aggregate(
        transform(_split_characters(reverse(digits)), to_luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )


def _match_iban_checksum(
    template: Column, randomized: Column, remainder: Column
) -> Column:
    """Combine letters from ``template`` and digits from ``randomized``, with check digits giving ``remainder``."""

    def keep_letter(old: Column, new: Column) -> Column:
        return when(old >= "a", old).otherwise(new)

    account = array_join(
        zip_with(
            _split_characters(template), _split_characters(randomized), keep_letter
        ),
        "",
    )
    # Check digits range from 02 to 98.
    check_digits = (
        pmod(remainder - _iban_remainder(overlay(account, lit("02"), 3)), lit(97)) + 2
    )
    return overlay(account, format_string("%02d", check_digits), 3)


def _iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN.

    The first four characters are moved to the end, and letters are converted to numbers starting at 10.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(
        _split_characters(concat(substr(iban, lit(5)), F.left(iban, lit(4)))),
        lit(0),
        update_remainder,
    )


def _extract_by_kind(text: Column, patterns: dict[str, str]) -> Column:
    """Extract the pattern for the row's ``kind`` from ``text``, or an empty string if there is no pattern or match."""
    matches = (
        when(col("kind") == kind, regexp_extract(text, pattern, 0))
        for kind, pattern in patterns.items()
    )
    return coalesce(*matches, lit(""))


def _is_numeric_kind() -> Column:
    return col("kind").isin(*_NUMBER_KINDS)


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating strings from two arrays, followed by the rest of the longer array."""
    return array_join(
        zip_with(left, right, lambda first, second: concat_ws("", first, second)), ""
    )
