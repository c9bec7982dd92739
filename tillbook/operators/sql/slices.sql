-- Every choice of the dashboard's filters, with its first and last day in the fiscal year ending in 2024.
SELECT *
FROM (VALUES ('all'), ('north'), ('south'), ('east'), ('west')) r(region_filter),
    (VALUES ('all'), ('premium'), ('standard'), ('basic')) s(segment_filter),
    (VALUES
        ('all', DATE '2023-04-01', DATE '2024-03-31'),
        ('q1', DATE '2023-04-01', DATE '2023-06-30'),
        ('q2', DATE '2023-07-01', DATE '2023-09-30'),
        ('q3', DATE '2023-10-01', DATE '2023-12-31'),
        ('q4', DATE '2024-01-01', DATE '2024-03-31')
    ) q(quarter_filter, opens, closes)
