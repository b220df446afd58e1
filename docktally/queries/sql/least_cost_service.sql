FROM @plan_after_floor(best_choices, 50)
