"""The fixed text forms of the operators, in one place.

Record fields are separated by an ASCII comma and words by one space. A key
label has one part per key field, "<name>:<value> " (so it ends with a
space). A saved count is "(<key>,<count>)" with no space and no escaping.
A printed count is "<key> : <count>". A NULL value is written "null".
"""

RECORD_SEPARATOR = ","
WORD_SEPARATOR = " "

LABEL_NAME_END = ":"
LABEL_PART_END = " "

PAIR_OPEN = "("
PAIR_SEPARATOR = ","
PAIR_CLOSE = ")"

COUNT_SEPARATOR = " : "

NULL_TEXT = "null"
