FROM $slice_segments
