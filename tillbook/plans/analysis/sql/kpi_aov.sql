SELECT aov FROM $headline
