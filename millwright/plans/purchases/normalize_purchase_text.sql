SELECT raw_text, normalized FROM ${cleaned_purchase_texts}
