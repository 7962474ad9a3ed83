-- An expression: the list raw_texts with its XML entities decoded.
list_transform(raw_texts, lambda text:
    replace(replace(replace(replace(replace(replace(
        text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#13;', chr(13)), '&amp;', '&'))
