SELECT * EXCLUDE (scope, overbilled_lines, explained) FROM @learned_from(all_lines)
