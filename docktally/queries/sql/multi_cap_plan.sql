WITH postal AS (FROM @choices_under_cap(regional_choices, 'Tessery', 0.13e0)),
all_three AS (FROM @choices_under_cap(postal, 'Brambleway', 0.33e0))
FROM @plan_after_floor(all_three, 50)
