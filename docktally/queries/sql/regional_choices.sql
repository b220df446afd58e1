FROM @choices_under_cap(best_choices, 'Vantrel', 0.18e0)
