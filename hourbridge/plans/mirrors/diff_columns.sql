SELECT feed, id, column_name, old_value, new_value FROM ${compared_cells} WHERE change = 'update'
