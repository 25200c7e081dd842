"""Per-row listing features as native ``Column`` expressions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value given to a positive amount divided by zero (a deliberate sentinel, not infinity).
ZERO_DIVISOR_FILL = 1_000_000.0

# Street-suffix abbreviations applied to the last word of an address, written
# long form -> short form.
SUFFIX_ABBREVIATIONS = {
    "street": "st", "avenue": "ave", "place": "pl", "boulevard": "blvd", "lane": "ln",
    "road": "rd", "parkway": "pkwy", "court": "ct", "plaza": "plz", "terrace": "ter",
    "center": "ctr", "square": "sq",
}

# A token: a maximal run of two or more Unicode letters, decimal digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"

_CREATED_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_created(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as wall-clock time with no zone; null when it does not parse.

    Built from the text's fields so no session time zone (and no daylight-saving gap)
    can shift the value.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _CREATED_PATTERN, i).cast("int")

    matched = text.rlike(_CREATED_PATTERN)
    return F.when(matched, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                                    part(6).cast("decimal(16,6)")))


def sentinel_ratio(numerator: Column, divisor: Column, zero_fill: float | None = ZERO_DIVISOR_FILL) -> Column:
    """numerator / divisor; a positive numerator over 0 gives ``zero_fill``, 0 / 0 gives null."""
    plain = F.try_divide(numerator.cast("double"), divisor.cast("double"))
    fill = F.lit(zero_fill).cast("double") if zero_fill is not None else F.lit(None).cast("double")
    return (F.when((divisor == 0) & (numerator > 0), fill)
            .when(divisor == 0, F.lit(None).cast("double"))
            .otherwise(plain))


def log_plus_one(x: Column) -> Column:
    """ln(x + 1), null when x + 1 is not positive."""
    return F.when(x > -1, F.log1p(x.cast("double")))


def rooms(beds: Column, baths: Column) -> Column:
    return beds.cast("double") + baths


def room_price_columns(price: str = "price", beds: str = "bedrooms", baths: str = "bathrooms",
                       bed_ratio_zero_fill: float | None = ZERO_DIVISOR_FILL) -> dict[str, Column]:
    """Room arithmetic, sentinel price ratios, price remainder and logs, as named columns."""
    p, b, ba = F.col(price), F.col(beds), F.col(baths)
    r = rooms(b, ba)
    ppr = sentinel_ratio(p, r)
    return {
        "rooms": r,
        "beds_minus_baths": b.cast("double") - ba,
        "price_per_room": ppr,
        "price_per_bed": sentinel_ratio(p, b),
        "price_per_bath": sentinel_ratio(p, ba),
        "bed_ratio": sentinel_ratio(b, r, bed_ratio_zero_fill),
        "price_mod_100": F.pmod(p, F.lit(100.0)),
        "log_price": log_plus_one(p),
        "log_price_per_room": log_plus_one(ppr),
    }


def _non_null_list(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<string>"))


def list_size(arr: Column) -> Column:
    return F.size(_non_null_list(arr))


def has_long_tag(tags: Column, min_length: int = 27) -> Column:
    return F.exists(_non_null_list(tags), lambda t: F.coalesce(F.length(t) >= min_length, F.lit(False))).cast("int")


def has_all_caps_tag(tags: Column, min_length: int = 5) -> Column:
    return F.exists(_non_null_list(tags),
                    lambda t: F.coalesce((F.length(t) >= min_length) & (t == F.upper(t)), F.lit(False))).cast("int")


def word_count(text: Column) -> Column:
    """Pieces of the text split on each single space; empty pieces count ('' gives 1)."""
    return F.size(F.split(F.coalesce(text, F.lit("")), " ", -1))


def list_feature_columns(photos: str = "photos", tags: str = "features", text: str = "description") -> dict[str, Column]:
    return {
        "num_photos": list_size(F.col(photos)),
        "num_features": list_size(F.col(tags)),
        "has_long_feature": has_long_tag(F.col(tags)),
        "has_all_caps_feature": has_all_caps_tag(F.col(tags)),
        "num_description_words": word_count(F.col(text)),
    }


def date_part_columns(ts: str = "created", prefix: str = "created") -> dict[str, Column]:
    """Year, month, day of month, hour and weekday (Monday 0 to Sunday 6)."""
    c = F.col(ts)
    return {
        f"{prefix}_year": F.year(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_day": F.dayofmonth(c),
        f"{prefix}_hour": F.hour(c),
        f"{prefix}_dow": F.weekday(c),
    }


def has_street_number(address: Column) -> Column:
    """1 if the first non-blank character is a digit, else 0 (blank or null gives 0)."""
    return F.coalesce(address, F.lit("")).rlike(r"(?U)^\s*\d").cast("int")


def address_suffix(address: Column) -> Column:
    """Last word, lower-cased, '.' and ',' stripped from both ends, abbreviated."""
    last = F.regexp_extract(F.coalesce(address, F.lit("")), r"(?U)(\S+)\s*$", 1)
    word = F.btrim(F.lower(last), F.lit(".,"))
    mapping = F.create_map(*[F.lit(x) for kv in SUFFIX_ABBREVIATIONS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, word), word)


def is_standard_suffix(suffix: Column) -> Column:
    return suffix.isin(*SUFFIX_ABBREVIATIONS.values()).cast("int")


def address_columns(street: str = "street_address", display: str = "display_address") -> dict[str, Column]:
    suffix = address_suffix(F.col(display))
    return {
        "has_st_num": has_street_number(F.col(street)),
        "disp_addr_suffix": suffix,
        "valid_addr_suffix": is_standard_suffix(suffix),
    }


def tag_tokens(tags: Column, stop_words: tuple[str, ...] = ()) -> Column:
    """Amenity tags to lower-case word tokens.

    Each tag's white-space-separated words are joined with '_', tags are joined with a
    space, the text is lower-cased and every maximal run of two or more word characters
    (Unicode letters, digits, '_') becomes a token; stop words are removed.
    """
    joined_words = F.transform(
        _non_null_list(tags),
        lambda t: F.regexp_replace(F.regexp_replace(F.coalesce(t, F.lit("")), r"(?U)^\s+|\s+$", ""),
                                   r"(?U)\s+", "_"))
    text = F.lower(F.array_join(joined_words, " "))
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        tokens = F.filter(tokens, lambda tok: ~F.array_contains(stop, tok))
    return tokens


def in_range(x: Column, lo: float, hi: float) -> Column:
    """lo <= x <= hi; null and NaN are out of range."""
    return F.coalesce((~F.isnan(x)) & x.between(lo, hi), F.lit(False))
