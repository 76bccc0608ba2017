SELECT * FROM ${chosen_list_prices} WHERE effective_date IS NOT NULL AND expiration_date IS NOT NULL
