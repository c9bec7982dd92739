SELECT * FROM $slice_totals
