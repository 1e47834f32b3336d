-- uses: all_examples as texts, cleaned_texts
SELECT example_id, cleaned FROM cleaned_texts
