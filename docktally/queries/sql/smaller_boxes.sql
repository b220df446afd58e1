FROM @savings_from(stocked_boxes)
