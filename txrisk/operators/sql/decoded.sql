-- Adds json_payload: the value as text, with U+FFFD for each byte sequence that is not UTF-8.
-- The hex digits are cut into characters, whole or begun; a whole one decodes by itself.
SELECT *, coalesce(try(decode(value)), array_to_string(list_transform(
    regexp_extract_all(hex(value),
        '(?:C[2-F]|D.)[89AB].'
        || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F48.|F[123][89AB].)(?:[89AB].){0,2}|..'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS json_payload
FROM $source
