"""DuckDB reference SQL for type normalization of the raw readings."""

_NUMBERS = r"""
    SELECT *,
        if(regexp_full_match(trim(reading_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?'),
            lower(trim(reading_text, ' ')), NULL) AS number,
        if(starts_with(number, '-'), '-0', '0') AS sign,
        ltrim(split_part(number, 'e', 1), '+-') AS mantissa,
        repeat('0', 110) || replace(mantissa, '.', '') || repeat('0', 110) AS padded,
        110 + length(split_part(mantissa, '.', 1))
            + coalesce(TRY_CAST(split_part(number, 'e', 2) AS INT), 0) AS point,
        ltrim(padded[:point], '0') AS whole
    FROM activities"""


def reading_as_decimal(precision: int, scale: int) -> str:
    """Build SQL that adds a decimal `reading` to activities by expanding scientific notation."""
    fixed_point = f"sign || whole || '.' || padded[point + 1:point + {scale + 1}]"
    return f"""
        SELECT *, TRY_CAST(round(TRY_CAST({fixed_point} AS DECIMAL(38,{scale + 1})), {scale})
            AS DECIMAL({precision},{scale})) AS reading
        FROM ({_NUMBERS})"""


SOURCE_TYPE_NORMALIZE_SQL = f"""
    SELECT order_activity_id,
        CASE WHEN reading_text IS NULL THEN 'null' WHEN number IS NULL THEN 'text'
            WHEN length(whole) <= 18 THEN 'number' ELSE 'overflow'
        END AS kind,
        if(kind = 'number', TRY_CAST(sign || whole AS BIGINT), NULL) AS whole_value,
        if(kind = 'number', reading, NULL) AS scaled_value,
        if(kind = 'number', NULL, reading_text) AS text_value
    FROM ({reading_as_decimal(25, 6)})"""
