SELECT domain, file_name, size_bytes FROM ae_files WHERE suffix(file_name, '.csv')
