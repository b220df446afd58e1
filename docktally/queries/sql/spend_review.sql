FROM (SELECT COLUMNS(*)::DOUBLE FROM headline_figures)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
