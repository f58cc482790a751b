SELECT centre_id, email FROM contacts
