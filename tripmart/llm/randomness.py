"""Test whether a token is uniformly random over its encoding's alphabet, using only native column expressions."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.expressions import let, total

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base58": "".join(symbol for symbol in _BASE62 if symbol not in "0IOl"),
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
}

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[^0-9A-Z]")


def detect_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding that has all of the token's symbols, or null."""

    def match_encoding(name: Column, alphabet: Column) -> Column:
        return F.when(
            F.btrim(token, alphabet) == "",
            F.struct(name.alias("name"), alphabet.alias("alphabet")),
        )

    return F.coalesce(
        *(
            match_encoding(F.lit(name), F.lit(alphabet))
            for name, alphabet in ENCODINGS.items()
        )
    )


def nonrandomness_score(token: Column, alphabet: Column) -> Column:
    """Return the negative log p-value under the null hypothesis that ``token`` is random. Higher means less random.

    Runs four tests: chi-squared on the symbols and on the character classes, a runs test around the alphabet midpoint,
    and lag-1 serial correlation. The smallest p-value is used, with a Bonferroni correction.
    """
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.instr(alphabet, symbol) - (alphabet_size + 1) / 2,
    )

    def independence_z_score(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        runs_z = (2 * sign_changes - (length - 1)) / F.sqrt(length - 1)
        correlation_z = (
            total(products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / F.sqrt(length - 1)
        )
        return F.greatest(F.abs(runs_z), F.abs(correlation_z))

    max_z_score = F.greatest(
        F.abs(_symbol_uniformity_z_score(token, alphabet)),
        _class_uniformity_z_score(token, alphabet),
        let(let(centred, _adjacent_products), independence_z_score),
    )
    # Lin's (1989) approximation of the two-tailed normal probability.
    return let(
        max_z_score,
        lambda z: F.greatest(0.717 * z + 0.416 * z * z - math.log(4), F.lit(0.0)),
    )


def _adjacent_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda left, right: left * right,
    )


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _symbol_uniformity_z_score(token: Column, alphabet: Column) -> Column:
    expected = F.length(token) / F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.length(token) - F.length(F.replace(token, symbol)),
    )
    chi_squared = (
        total(F.transform(counts, lambda count: F.pow(count - expected, 2))) / expected
    )
    return _chi_squared_to_z_score(chi_squared, F.length(alphabet) - 1)


def _class_uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of a chi-squared test on character class counts.

    The per-symbol test has little power on short tokens, but words and identifiers tend to lack digits or capitals.
    """
    terms, class_indicators = [], []
    for class_pattern in map(F.lit, _CHARACTER_CLASSES):
        expected = F.length(token) * (
            F.regexp_count(alphabet, class_pattern) / F.length(alphabet)
        )
        squared_error = F.pow(F.regexp_count(token, class_pattern) - expected, 2)
        terms.append(F.coalesce(F.try_divide(squared_error, expected), F.lit(0.0)))
        class_indicators.append(F.rlike(alphabet, class_pattern).cast("int"))
    return _chi_squared_to_z_score(sum(terms), sum(class_indicators) - 1)
