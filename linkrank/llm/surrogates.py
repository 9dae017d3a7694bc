"""Replacing personal data and secrets in texts with keyed surrogates.

Each detected entity gets a made-up value of its own type and format: digits
stay digits, letters keep their case and script, a given name becomes
another of the same script and gender, an address or number that could be
checked still checks.  The value depends only on the entity and a secret
key, so an entity has the same surrogate everywhere (texts still agree on
who is who) and nobody without the key can undo it.

Surrogates of different entities must differ, and none may equal a real
entity of the texts.  Both are checked over the distinct entities; those
that clash are derived anew until none does.

Everything runs as built-in column functions: one pass finds the distinct
entities, a second cuts each text at its entities and joins the pieces with
the surrogates in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.names import GIVEN_NAMES, SECOND_FAMILY_NAMES, any_of
from linkrank.llm.tables import Stages

# A letter or digit is replaced by another of the same set.
ALPHABETS = (
    "0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιου", "ΑΕΗΙΟΥ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)

# Any other letter becomes one of these of its script, or else a Latin one.
OTHER_LETTERS = (
    (r"[\p{IsLatin}&&\p{Lu}]", "ÀÁÂÄÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜ"), (r"\p{IsLatin}", "àáâäèéêëìíîïñòóôöùúûü"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "БВГДЖЗЙКЛМНПРСТФХЦЧШ"), (r"\p{IsCyrillic}", "бвгджзйклмнпрстфхцчш"),
    (r"[\p{IsGreek}&&\p{Lu}]", "ΆΈΉΊΌΎΏΩ"), (r"\p{IsGreek}", "άέήίόύώω"),
    (r"\p{IsArabic}", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"), (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"\p{IsDevanagari}", "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह"), (r"\p{IsThai}", "กขคงจชซญดตถทธนบปผพฟมยรลวสหอ"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワ"),
    (r"\p{IsHangul}", "".join(map(chr, range(0xAC00, 0xD7A4, 28)))), (r"\p{IsHan}", "".join(map(chr, range(0x4E00, 0x9FA6, 41)))),
    (r"\p{N}", "0123456789"), (r"\p{Lu}", "BCDFGHJKLMNPQRSTVWXYZ"), (r"[\p{L}\p{M}]", "bcdfghjklmnpqrstvwxyz"),
)

_LETTER = r"\p{L}\p{M}"
_WORD = rf"{_LETTER}\p{{N}}"
_GIVEN = any_of(" ".join(GIVEN_NAMES).split())
_CAPITALISED = r"(?:Ma?c|[OD]['’])?\p{Lu}[\p{Ll}\p{M}]+"
# Between given and family name: initials, further given names, and words such as "van" and "de la".
_MIDDLE = rf"(?:(?:\p{{Lu}}\.|{_GIVEN}|de|la|las|los|del|di|da|du|van|von|der|den|zu|le|y) ){{0,3}}"
_PHONES = (
    r"(?:\+|00(?=[1-9]\d{0,2}[ .-]))\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,5}",
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # 555 123 4567
    r"0\d(?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}(?![ .-]?\d)",  # 01 23 45 67 89
    r"(?:\(0\d{1,4}\) ?|0\d{2,4}[ -])\d{3,4}[ -]\d{3,4}(?![ -]?\d)",  # 020 7946 0958
    r"(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?/ ?|[ -]))(?:\d{5,8}|\d{2,3}(?: \d\d){2,3})(?![ -]?\d)",  # 030 1234567, 0221 / 123 45 67
    r"(?<=(?:[Tt]el|[Tt]eléfono|[Tt]elefon|[Tt]éléphone|[Pp]hone|[Mm]obile|[Mm]óvil|[Hh]andy|[Ff]ax)[.:]{0,2} ?)\(?\d(?:[ ()./-]{0,2}\d){5,13}",
)
PATTERNS = {
    "email": rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]{{1,64}}@[{_WORD}-]+(?:\.[{_WORD}-]+)+",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": rf"(?<![{_WORD}+])(?:{'|'.join(_PHONES)})(?!\d)",
    "national_id": rf"(?<![{_WORD}-])\d{{3}}-\d{{2}}-\d{{4}}(?![{_WORD}-])",
    "card": rf"(?<![{_WORD}])\d(?:[ -]?\d){{12,18}}(?![{_WORD}])",
    "account": rf"(?<![{_WORD}])[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[A-Z0-9]{{1,3}})?(?![{_WORD}])",
    "secret": rf"(?<![{_WORD}])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{{20,}}(?![{_WORD}])",
    "name": (
        rf"(?<![{_LETTER}])(?=\p{{Lu}}){_GIVEN}(?:-{_CAPITALISED})? {_MIDDLE}{_CAPITALISED}(?:-{_CAPITALISED})*"
        rf"(?: (?:y )?{any_of(SECOND_FAMILY_NAMES.split())}(?![{_LETTER}]))?(?![{_LETTER}])"
    ),
}
# Only names have neither a digit nor an @ near their start, so most words are passed over at once.
ENTITY = (
    rf"(?<![{_WORD}])(?:(?=[^\d@\s]{{0,64}}[\d@])(?:"
    + "|".join(p for kind, p in PATTERNS.items() if kind != "name")
    + f")|{PATTERNS['name']})"
)


def _number(seed: Column, salt: Column | int) -> Column:
    return F.xxhash64(seed, F.lit(salt) if isinstance(salt, int) else salt)


def _pick(text: Column | str, seed: Column, salt: Column | int) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.substring(text, F.pmod(_number(seed, salt), F.length(text)).cast("int") + 1, F.lit(1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _reletter(value: Column, seed: Column, alphabets: tuple[str, ...] = ALPHABETS, others: tuple[tuple[str, str], ...] = ()) -> Column:
    """The value with every letter and digit exchanged for another of its kind."""

    def all_with(seed: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            letters = F.when(F.lit(False), char)
            for known in alphabets:
                letters = letters.when(F.instr(F.lit(known), char) > 0, F.lit(known))
            if others:
                letters = letters.when(char <= "\x7f", F.lit(None))
            for script, known in others:
                letters = letters.when(char.rlike(script), F.lit(known))
            return _let(letters, lambda known: F.coalesce(_pick(known, seed, at), char))

        return F.array_join(F.transform(F.split(value, ""), one), "")

    return _let(seed, all_with)


def _is_name(value: Column) -> Column:
    """Of all entities, only names have neither digits nor an @."""
    return F.contains(value, F.lit(" ")) & ~value.rlike(r"[\d@]")


def _name(value: Column, seeded: Callable[[Column], Column], attempt: Column) -> Column:
    """Every part of the name exchanged by itself, so people of one family still share its name."""
    parts = F.split(value, r"(?<=[ -])")

    def one(part: Column, at: Column) -> Column:
        word = F.regexp_extract(part, "^[^ -]*", 0)
        last = at == F.size(parts) - 1
        # A short name runs out of others like it, so later attempts are longer.
        longer = F.when(last, F.concat(word, F.repeat(F.lower(F.substring(word, -1, 1)), (attempt / 4).cast("int")))).otherwise(word)
        lists = F.when(last, F.lit(None).cast("array<string>"))
        for names in GIVEN_NAMES:
            choices = F.split(F.lit(" ".join(dict.fromkeys(names.split()))), " ")
            lists = lists.when(F.array_contains(choices, word), choices)

        def other(names: Column) -> Column:
            step = F.pmod(_number(seeded(word), -1), F.size(names) - 1)
            return F.get(names, F.pmod(F.array_position(names, word) + step, F.size(names)).cast("int"))

        new = F.coalesce(_let(lists, other), _reletter(longer, seeded(word), others=OTHER_LETTERS))
        return F.concat(F.when(word.rlike(r"^\p{Ll}"), word).otherwise(new), F.substr(part, F.length(word) + 1))  # "van" stays

    return F.array_join(F.transform(parts, one), "")


def _card(value: Column, new: Column) -> Column:
    """The new number with a check digit that is valid if the old one was."""

    def checks(number: Column) -> Column:
        return F.call_function("luhn_check", F.regexp_replace(number, "[ -]", ""))

    body = F.substr(new, F.lit(1), F.length(new) - 1)
    checked = F.transform(F.split(F.lit("0123456789"), ""), lambda d: F.concat(body, d))
    valid = F.filter(checked, checks)
    return F.when(checks(value), F.get(valid, F.lit(0))).otherwise(new)


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one entity; another ``attempt`` gives another one."""

    def seeded(part: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), part, attempt.cast("string")), 256)

    seed = seeded(value)
    host = F.substring_index(value, "@", -1)
    ending = F.substring_index(host, ".", -1)
    domain = F.concat(
        F.lit("@"), _reletter(F.lit("bacedi7"), seeded(host), ALPHABETS[:5]), F.lit(".example."), F.when(ending.isin("net", "org"), ending).otherwise("com")
    )
    address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(_number(seed, i), F.lit(223)) + 1).cast("string")), ".")
    hexadecimal = ("0123456789", "abcdef", "ABCDEF")

    def is_a(kind: str) -> Column:
        return value.rlike(rf"^(?:{PATTERNS[kind]})$")

    def relettered(kind: Column) -> Column:
        """The country of a phone number or account and the first digit of a card stay."""
        country = F.regexp_extract(value, r"^\+\d{1,3}(?!\d)|^\+\d|^\(?0+|^", 0)
        kept = F.when(kind == "phone", F.length(country)).when(kind == "card", 1).when(kind == "account", 2).otherwise(0)
        changed = F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(F.substr(value, kept + 1))
        new = F.concat(F.substr(value, F.lit(1), kept), _reletter(changed, seed, others=OTHER_LETTERS))
        return _let(new, lambda new: F.when(kind == "email", F.concat(new, domain)).when(kind == "card", _card(value, new)).otherwise(new))

    kind = F.when(F.contains(value, F.lit("@")), "email").when(_is_name(value), "name")
    for other in ("address", "phone", "card", "account"):
        kind = kind.when(is_a(other), other)
    kind = kind.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hexadecimal").otherwise("other")
    return _let(
        kind,
        lambda kind: F.when(kind == "name", _name(value, seeded, attempt))
        .when(kind == "address", address)
        .when(kind == "hexadecimal", _reletter(value, seed, hexadecimal))
        .otherwise(relettered(kind)),
    )


def entity_surrogates(docs: DataFrame, key: str, text: str = "text", pattern: str = ENTITY) -> DataFrame:
    """(value, surrogate, attempt) for every distinct entity; no two surrogates are equal and none is an entity."""
    stages = Stages(docs.sparkSession, "surrogates")
    found = F.explode(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))))
    values = docs.select(found.alias("value")).distinct().withColumn("attempt", F.lit(0))
    turn = 0
    current = stages.write(values.withColumn("surrogate", surrogate(F.col("value"), key, F.col("attempt"))), "entities-0")
    while True:
        real = current.select(F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        # The smallest value keeps a surrogate that several came to.
        owner = current.groupBy("surrogate").agg(F.min("value").alias("owner"))
        judged = current.join(owner, "surrogate").join(real, "surrogate", "left")
        clash = F.coalesce("taken", F.lit(False)) | (F.col("value") != F.col("owner"))
        clashing = stages.write(judged.where(clash).select("value", (F.col("attempt") + 1).alias("attempt")), f"clashes-{turn}")
        if clashing.isEmpty():
            return current
        turn += 1
        again = clashing.withColumn("surrogate", surrogate(F.col("value"), key, F.col("attempt")))
        kept = current.join(clashing.select("value"), "value", "left_anti")
        current = stages.write(kept.unionByName(again), f"entities-{turn}")


def _woven(pieces: Column, between: Column) -> Column:
    """The pieces as one text, with these strings in between."""
    return F.array_join(F.zip_with(pieces, between, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str | None = None, pattern: str = ENTITY) -> DataFrame:
    """``docs`` with surrogates in place of every entity of ``text``; null texts stay null.

    Where a text also has a part of a found name alone, such as the family
    name, that becomes the same part of the surrogate.

    ``count`` names an extra column for the number of replacements.
    """
    entities = entity_surrogates(docs, key, text, pattern)
    changed = entities.where("attempt > 0").select("value", "attempt")
    names = docs.columns
    rows = docs.withColumn("_found", F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
    if changed.isEmpty():
        attempts = F.lit(None).cast("map<string,int>")
    else:
        # Texts with an entity whose first surrogate clashed carry its later attempt.
        hashed = rows.withColumn("_hash", F.sha2(text, 256))
        mentions = hashed.select("_hash", F.explode("_found").alias("value")).distinct().join(changed, "value")
        maps = mentions.groupBy("_hash").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("_attempts"))
        rows, attempts = hashed.join(maps, "_hash", "left"), F.col("_attempts")
    new = F.transform("_found", lambda v: surrogate(v, key, F.coalesce(F.try_element_at(attempts, v), F.lit(0))))
    rows = rows.withColumn("_new", new)
    # The parts of the names found, and what became of them; a text may go on with "Smith" or "Maria" alone.
    named = F.filter(F.arrays_zip("_found", "_new"), lambda pair: _is_name(pair["_found"]))
    rows = rows.withColumn("_found_parts", F.flatten(F.transform(named, lambda pair: F.split(pair["_found"], "[ -]"))))
    rows = rows.withColumn("_new_parts", F.flatten(F.transform(named, lambda pair: F.split(pair["_new"], "[ -]"))))
    alone = F.array_distinct(F.filter("_found_parts", lambda part: part.rlike(rf"^\p{{Lu}}[{_LETTER}'’]+$")))
    rows = rows.withColumn("_mention", F.concat(F.lit(rf"(?<![{_LETTER}])(?:"), F.array_join(alone, "|"), F.lit(rf")(?![{_LETTER}])")))
    has_names = F.size("_found_parts") > 0

    def mentions(piece: Column) -> Column:
        return F.regexp_extract_all(piece, F.col("_mention"), F.lit(0))

    def rename(piece: Column) -> Column:
        others = F.transform(mentions(piece), lambda m: F.get("_new_parts", (F.array_position("_found_parts", m) - 1).cast("int")))
        return _woven(F.split(piece, F.col("_mention"), -1), others)

    between = F.split(F.col(text), pattern, -1)
    joined = F.when(has_names, _woven(F.transform(between, rename), F.col("_new"))).otherwise(_woven(between, F.col("_new")))
    replaced = F.when(F.size("_found") > 0, joined).otherwise(F.col(text))
    columns = [replaced.alias(c) if c == text else F.col(c) for c in names]
    if count:
        later = F.aggregate(between, F.lit(0), lambda n, piece: n + F.size(mentions(piece)))
        columns.append((F.greatest(F.size("_found"), F.lit(0)) + F.when(has_names, later).otherwise(0)).alias(count))
    return rows.select(*columns)
