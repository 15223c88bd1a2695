"""Column expressions used across the jobs; all but one run inside the JVM."""

from gatehouse.functions.columns import (exact_sum, fold_spelling, haversine_km, purchase_year,
                                         wall_clock, year_month)

__all__ = ["exact_sum", "fold_spelling", "haversine_km", "purchase_year", "wall_clock",
           "year_month"]
