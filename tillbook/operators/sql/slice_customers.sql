-- Each slice with the customers that its region and segment filters admit.
SELECT * FROM $slices JOIN customers ON region_filter IN ('all', region) AND segment_filter IN ('all', segment)
