-- Parquet statistics leave NaN out, and DuckDB would skip a bare range test on their word.
isfinite(p_leave) AND p_leave BETWEEN 0 AND 1
