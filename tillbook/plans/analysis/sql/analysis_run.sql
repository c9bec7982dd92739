SELECT * FROM $headline
