SELECT entry_code AS currency_id, entry_text AS name FROM code_list WHERE list_name = 'currency'
