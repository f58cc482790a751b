SELECT province_id, province FROM provinces
