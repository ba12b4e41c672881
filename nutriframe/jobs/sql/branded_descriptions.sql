SELECT b.fdc_id, d.description, d.publication_date FROM branded_food b LEFT JOIN branded_desc d ON b.fdc_id = d.fdc_id
