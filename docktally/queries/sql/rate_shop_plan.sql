FROM @plan_after_floor(regional_choices, 50)
