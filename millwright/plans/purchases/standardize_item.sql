SELECT raw_text, term FROM ${interpreted_texts} WHERE kind = 'item'
