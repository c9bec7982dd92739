FROM $slice_cards
