{dim_customer}
