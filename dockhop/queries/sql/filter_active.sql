SELECT * FROM read_status WHERE contains(state, 'Active')
